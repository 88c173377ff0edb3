"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. They read
only their documented columns, so other columns can have any name. Filtering and mixing operators
return the input columns unchanged.

Text is never truncated. A very long document is processed by a single task, in linear time and
with memory usage of tens of times the document's size.
"""

from pitchside.core.session import register_module_by_value

register_module_by_value(__name__)
