"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

- Only ``doc_id`` and ``text`` are read, so other columns may have any name. Operators that filter
  or rewrite documents pass those columns through.
- Null text is treated as an empty string, and texts are never truncated.
- Every input row produces an output row, and empty input produces empty output.
- IDs may be null or duplicated. Rows with the same ID and text count as one document and get the
  same result. Where order matters, rows sort by ascending ID, nulls last, then by text hash.
- Words, lines and texts are compared by 64-bit hashes.
- The input may be reread, by design or after executor loss, so it must be deterministic: the same
  rows in the same order, as with files and checkpoints.
"""

from rosterlake.session import register_module_by_value

register_module_by_value(__name__)
