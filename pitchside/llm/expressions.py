"""Algorithms written as Spark SQL expressions, so that they run in the JVM."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `name` bound to `value`, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def within_edit_distance(left: str, right: str, limit: str, band: int) -> str:
    """Return SQL that checks whether the Levenshtein distance of two strings is at most `limit`.

    `limit` must not exceed `band`, which is at most 30. The common prefix and suffix are stripped
    before applying the banded bit-parallel algorithm (Hyyrö, 2003), which stores a column's
    `2 * band + 1` deltas in one integer and takes one step per code point.
    """
    min_length = f"least(length({left}), length({right}))"
    prefix_length = common_prefix_length(left, right)
    suffix_length = _binary_search_max(
        f"{min_length} - head", f"substr({left}, -n) = substr({right}, -n)"
    )

    def trim_and_split(text: str) -> str:
        trimmed = f"substr({text}, head + 1, length({text}) - head - tail)"
        return f"array_remove(split({trimmed}, ''), '')"

    predicate = f"{_banded_edit_distance('down', 'across', limit, band)} <= {limit}"
    bindings = {
        "head": prefix_length,
        "tail": suffix_length,
        "down": trim_and_split(left),
        "across": trim_and_split(right),
    }
    for name, value in reversed(bindings.items()):
        predicate = let(name, value, predicate)
    return f"if(abs(length({left}) - length({right})) <= {limit}, {predicate}, false)"


def common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the length of the longest common prefix of two strings, in code points."""
    return _binary_search_max(
        f"least(length({left}), length({right}))", f"left({left}, n) = left({right}, n)"
    )


def _binary_search_max(upper_bound: str, predicate: str) -> str:
    """Return SQL that binary-searches for the largest `n <= upper_bound` satisfying `predicate`."""
    bits = f"sequence(int(log2({upper_bound} + 1)), 0, -1)"
    step = let(
        "n", "found + shiftleft(1, bit)", f"if(n <= most AND {predicate}, n, found)"
    )
    return let("most", upper_bound, f"aggregate({bits}, 0, (found, bit) -> {step})")


def _banded_edit_distance(
    row_chars: str, column_chars: str, limit: str, band: int
) -> str:
    """Return SQL for the edit distance of two arrays, or any value above `limit` if it is exceeded.

    Bit `b` of column `j` represents row `j + b - band`. `rise` and `fall` flag vertical deltas of
    +1 and -1 from the cell above, and `level` flags a diagonal delta of zero. The distance is
    accumulated along the diagonal that ends in the last cell.
    """
    band_mask = (1 << 2 * band + 1) - 1
    upper_band_mask = (1 << band) - 1
    length_diff = f"size({row_chars}) - size({column_chars})"
    match_mask = " | ".join(
        f"if(get({row_chars}, state.j + {bit - band}) <=> letter, {1 << bit}L, 0L)"
        for bit in range(2 * band + 1)
    )
    diagonal_zero = f"((((same & state.rise) + state.rise) ^ state.rise) | same | state.fall) & {band_mask}L"
    horizontal_positive = "(state.fall | ~(level | state.rise))"
    next_state = f"""named_struct(
        'j', state.j + 1,
        'rise', ((level & state.rise) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L,
        'fall', shiftright(level, 1) & {horizontal_positive},
        'edits', state.edits + 1 - getbit(level, {band} + {length_diff}))"""
    initial_state = f"(0 AS j, {band_mask - upper_band_mask}L AS rise, {upper_band_mask}L AS fall, abs({length_diff}) AS edits)"
    step = let("same", match_mask, let("level", diagonal_zero, next_state))
    return f"""aggregate({column_chars}, {initial_state},
        (state, letter) -> if(state.edits > {limit}, state, {step})).edits"""


def sample_hypergeometric(total: str, successes: str, draws: str, seed: str) -> str:
    """Return SQL that samples the number of successes in `draws` draws without replacement.

    The population has `total` items, of which `successes` are successes. Uses the Gumbel-max trick
    with noise derived from `seed`, computing each probability from the previous one by a ratio.
    Outcomes more than `5 * sqrt(successes)` from the mean are skipped; by Hoeffding's bound their
    combined probability is below 1e-21.
    """
    mean = f"double({successes}) * {draws} / greatest({total}, 1)"
    low = f"greatest(0L, {draws} + {successes} - {total}, floor({mean} - 5 * sqrt({successes})))"
    high = f"least({successes}, {draws}, ceil({mean} + 5 * sqrt({successes})))"
    uniform = f"(shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {1 << 52}D"
    ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({total} - {successes} - {draws} + k + 1)"
    step = f"""named_struct(
        'chance', race.chance + ln({ratio}),
        'best', greatest(race.best, (race.chance - ln(-ln({uniform})) AS key, k AS k)))"""
    initial_state = "named_struct('chance', 0D, 'best', named_struct('key', double('-inf'), 'k', 0L))"
    return f"aggregate(sequence({low}, {high}), {initial_state}, (race, k) -> {step}).best.k"


def permute_index(index: str, size: str, seed: str, rounds: int = 32) -> str:
    """Return SQL that maps `index` through a random permutation of `[0, size)` chosen by `seed`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs all indices at
    random and uses one random bit per pair to decide whether to swap.
    """
    partner = f"pmod(shiftrightunsigned(xxhash64({seed}, step), 1) - x, {size})"
    swap = let("y", partner, f"if(xxhash64({seed}, step, greatest(x, y)) < 0, y, x)")
    return f"aggregate(sequence(1, {rounds}), bigint({index}), (x, step) -> {swap})"
