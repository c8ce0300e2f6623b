"""Operators that turn a raw text corpus into training data for language models.

A document table has the columns ``doc_id`` and ``text``; some operators also read ``lang``,
``source`` or ``n_chars``. All operators handle these edge cases the same way, and document any
additional behaviour themselves:

- Null text is treated as an empty string. A null id, language or source is a regular value.
- Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name, and pass through unchanged when an operator
  returns the documents.
"""
