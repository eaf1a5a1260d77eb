"""Operators that turn a raw text corpus into language-model training data.

They read the columns ``doc_id`` (an integer) and ``text``, or ``page_id``, ``url`` and ``html``,
and handle edge cases consistently:

- Every row is a document. Null and duplicate ids pass through like any other value, and
  duplicate rows are treated as duplicate documents.
- Null text is treated as an empty string. Text is processed in full, regardless of length.
- An empty input produces an empty result.
- Extra columns do not affect an operator. If they are passed through, an output column replaces
  the input column of the same name.

Embedding operators read ``vec_id`` and the array column ``embedding``. A vector is *invalid* if it is
null, contains a null or non-finite value, or differs from the most common dimension in its table.

Nothing else in the library depends on this subpackage.
"""
