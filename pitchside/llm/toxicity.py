"""Score documents for toxicity with a weighted lexicon, and learn a lexicon from labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, lit, xxhash64

from pitchside.llm.arrays import objects, sizes_to_parent_indices, slice_batches
from pitchside.llm.lexicon import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    normalize_entry,
    folded_words,
)
from pitchside.llm.steps import broadcast_if_small, scratch, select_texts

_STEM_LENGTHS = (4, 12)
_LENGTH_POWERS = (0.25, 0.5, 0.75, 1.0)
_MIN_PRECISION = 0.5
_PRIOR_EXAMPLES = 2
_ATTRIBUTION_ITERATIONS = 10


def toxicity_score(text: Column | str, lexicon: Lexicon = ENGLISH_INSULTS) -> Column:
    """Return a score in [0, 1). Text with no matches, including null or empty text, scores 0."""

    @arrow_udf("double")
    def score(texts):
        matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions)
        weights = [*lexicon.weights.values()]
        densities = np.zeros(len(texts))
        for row, words in enumerate(map(folded_words, objects(texts))):
            if matches := matcher.matches(words):
                densities[row] = (
                    sum(weights[i] for i in matches)
                    / len(words) ** lexicon.length_power
                )
        return pa.array(densities / (densities + lexicon.threshold))

    return score(coalesce(text, lit("")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return each row's `doc_id` and the toxicity `score` of its full text.

    Rows are scored independently, regardless of their ids, and empty input gives empty output.
    Scoring takes time linear in the text's length and memory of about ten times its size.
    """
    return docs.select("doc_id", toxicity_score("text", lexicon).alias("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Keep rows that `score_toxicity` scores below 0.5, with all columns. Accepts empty input."""
    return docs.filter(toxicity_score("text", lexicon) < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = ENGLISH_INSULTS,
    *,
    max_examples: int = 50_000,
) -> Lexicon:
    """Reweight `prior` and extend it with terms that predict `toxic` = 1 in `labels`.

    The lexicon is fitted on at most `max_examples` labelled documents, sampled by id hash. Null
    labels and ids are ignored. A duplicated id is toxic if any of its labels is, and its
    lexicographically greatest text is used. If either class is missing, `prior` is returned.

    Candidates are the words and stems that are significantly more frequent in toxic examples. Each
    toxic example is attributed fractionally to the candidates it contains. Candidates with a total
    attribution below one example are pruned, because they only co-occur with toxic terms, like the
    other words of a heavily duplicated toxic text. An entry's weight is the toxic fraction of the
    examples containing it. The length power and threshold minimise classification errors.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch(docs.sparkSession) as stage:
        labelled = select_texts(docs).join(
            broadcast_if_small(sample, max_examples), "doc_id"
        )
        examples = stage(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        partial_counts = examples.mapInArrow(
            _count_words_by_label, "word string, toxic bigint, clean bigint"
        )
        word_counts = stage(
            partial_counts.groupBy("word").agg(*_label_count_aggregates())
        )
        n_toxic, n_clean, vocab_size = word_counts.agg(
            *_label_count_aggregates(), count("*")
        ).first()
        if not n_toxic or not n_clean:
            return prior
        candidates = _select_candidate_terms(
            word_counts, n_toxic / (n_toxic + n_clean), log(vocab_size)
        )
        priors = dict.fromkeys(candidates, 0.0)
        priors |= {
            normalize_entry(entry): weight for entry, weight in prior.weights.items()
        }
        matches = _match_entries(examples, list(priors), prior.exceptions).toArrow()
    return _fit_lexicon(prior, priors, matches.sort_by("doc_id"))


def _label_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples that contain each word."""
    for batch in slice_batches(batches):
        clean_counts, toxic_counts = Counter(), Counter()
        for text, label in zip(objects(batch["text"]), objects(batch["toxic"])):
            (toxic_counts if label else clean_counts).update(set(folded_words(text)))
        yield pa.record_batch(
            {
                "word": pa.array([*toxic_counts, *clean_counts], pa.string()),
                "toxic": pa.array(
                    [*toxic_counts.values(), *[0] * len(clean_counts)], pa.int64()
                ),
                "clean": pa.array(
                    [*[0] * len(toxic_counts), *clean_counts.values()], pa.int64()
                ),
            }
        )


def _select_candidate_terms(
    word_counts: DataFrame, base_rate: float, min_llr: float
) -> list[str]:
    """Select words and stems whose toxic rate far exceeds `base_rate`, by log-likelihood ratio."""
    min_length, max_length = _STEM_LENGTHS
    lengths = f"explode(sequence({min_length}, least(length(word), {max_length}))) AS n"
    # Only consider a stem if words in toxic examples differ in the character that follows it.
    next_char = "if(toxic > 0, ascii(substr(word, n + 1, 1)), NULL)"
    stem_counts = (
        word_counts.filter(f"length(word) >= {min_length}")
        .selectExpr("*", lengths)
        .groupBy(expr("concat(left(word, n), '*') AS word"))
        .agg(
            *_label_count_aggregates(),
            expr(f"min({next_char}) < max({next_char}) AS branches"),
        )
        .filter("branches")
        .drop("branches")
    )
    precision = "toxic / (toxic + clean)"
    llr = expr(
        f"toxic * ln({precision} / {base_rate}D) "
        f"+ coalesce(clean * ln((1 - {precision}) / {1 - base_rate}D), 0)"
    )
    candidates = (
        word_counts.union(stem_counts)
        .filter(f"{precision} >= {max(_MIN_PRECISION, base_rate)}D")
        .filter(llr >= min_llr)
        .orderBy(llr.desc(), "word")
    )
    return [row.word for row in candidates.collect()]


def _match_entries(
    examples: DataFrame, entries: list[str], exceptions: tuple[str, ...]
) -> DataFrame:
    """Return each example's `n_words`, the indices of its matched `entries`, and their `counts`."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(entries, exceptions)
        int_list_type = pa.list_(pa.int32())
        for batch in slice_batches(batches):
            word_lists = map(folded_words, objects(batch["text"]))
            n_words, match_counts = zip(
                *((len(words), Counter(matcher.matches(words))) for words in word_lists)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "entries": pa.array(
                        [list(counts) for counts in match_counts], int_list_type
                    ),
                    "counts": pa.array(
                        [list(counts.values()) for counts in match_counts],
                        int_list_type,
                    ),
                }
            )

    schema = "doc_id bigint, toxic boolean, n_words bigint, entries array<int>, counts array<int>"
    return examples.mapInArrow(match_batches, schema)


def _fit_lexicon(
    prior: Lexicon, priors: dict[str, float], matches: pa.Table
) -> Lexicon:
    is_toxic, n_words = (matches[name].to_numpy() for name in ("toxic", "n_words"))
    entries, counts = (matches[name].combine_chunks() for name in ("entries", "counts"))
    example_idx = sizes_to_parent_indices(entries.value_lengths().to_numpy())
    entry_idx = entries.flatten().to_numpy()
    prior_weights = np.array(list(priors.values()))
    stem_idx = _find_longest_stems(list(priors))
    # Reassign the matches of each pruned entry to its stem, then recompute the weights.
    while True:
        weights = _weights(example_idx, entry_idx, is_toxic, prior_weights)
        reassigned_idx = np.where(
            weights[entry_idx] > 0, entry_idx, stem_idx[entry_idx]
        )
        if (reassigned_idx == entry_idx).all():
            break
        entry_idx = reassigned_idx

    fitted_weights = {
        entry: round(float(w), 6) for entry, w in zip(priors, weights) if w
    }
    raw_scores = np.bincount(
        example_idx, weights[entry_idx] * counts.flatten().to_numpy(), len(is_toxic)
    )
    has_match = raw_scores > 0
    if not has_match.any():
        return replace(prior, weights=fitted_weights)
    results_by_power = {
        power: _find_best_threshold(
            raw_scores[has_match] / n_words[has_match] ** power, is_toxic[has_match]
        )
        for power in _LENGTH_POWERS
    }
    power = min(results_by_power, key=lambda power: results_by_power[power][0])
    return Lexicon(fitted_weights, prior.exceptions, power, results_by_power[power][1])


def _find_longest_stems(entries: list[str]) -> np.ndarray:
    """Return the index of each entry's longest stem among the others, or its own index if none."""
    entry_to_idx = {entry: i for i, entry in enumerate(entries)}

    def find_longest_stem(entry: str) -> str:
        stems = (entry[:length] + "*" for length in range(len(entry), 0, -1))
        return next(
            (stem for stem in stems if stem != entry and stem in entry_to_idx), entry
        )

    return np.array(
        [entry_to_idx[find_longest_stem(entry)] for entry in entries], np.int64
    )


def _weights(
    example_idx: np.ndarray,
    entry_idx: np.ndarray,
    is_toxic: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Compute each entry's weight from (example, entry) match pairs. Pruned entries get 0."""

    def sum_by_entry(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(entry_idx, values, len(prior_weights))

    toxic_counts = sum_by_entry(is_toxic[example_idx])
    total_counts = sum_by_entry(None)
    meets_precision = toxic_counts >= _MIN_PRECISION * total_counts
    attribution = toxic_counts * meets_precision
    for _ in range(_ATTRIBUTION_ITERATIONS):
        contributions = attribution[entry_idx] * is_toxic[example_idx]
        example_totals = np.maximum(
            np.bincount(example_idx, contributions), np.finfo(float).tiny
        )
        attribution = sum_by_entry(contributions / example_totals[example_idx])
    weights = (toxic_counts + _PRIOR_EXAMPLES * prior_weights) / (
        total_counts + _PRIOR_EXAMPLES
    )
    return weights * (meets_precision & ((attribution >= 1) | (prior_weights > 0)))


def _find_best_threshold(
    densities: np.ndarray, is_toxic: np.ndarray
) -> tuple[int, float]:
    """Return the minimum error count and a threshold achieving it, midway between two densities."""
    unique_densities, inverse = np.unique(densities, return_inverse=True)
    error_deltas = np.bincount(inverse, np.where(is_toxic, 1, -1))
    errors = (~is_toxic).sum() + np.cumsum(error_deltas) - error_deltas
    best = errors.argmin()
    return (
        int(errors[best]),
        float(unique_densities[best] + (unique_densities[best - 1] if best else 0)) / 2,
    )
