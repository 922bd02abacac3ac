"""Prepare text for language model training: filtering, deduplication, decontamination, formatting and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow this contract:

- Every input row yields one output row, with its other columns unchanged. An input column with the same name as
  one of the operator's output columns is overwritten. No other column name can collide.
- Null text is treated as empty, and text is never truncated.
- Duplicate rows get identical results. Rows that share an id are separate documents, and neither precedes the other.
- A row with a null id has no position in the corpus order, so deduplication passes it through and ignores its text.
- An empty input produces an empty result with the usual schema.
"""

from quotewright.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
