"""Operators that turn a raw text corpus into training data for language models.

Documents are read from the ``doc_id`` (integer) and ``text`` columns. Ids may be null or
duplicated; each row is treated as a separate document. Null text is treated as an empty string.
Other columns are ignored or passed through unchanged, regardless of their names.

Most operators read their input more than once, and any task may be retried, so the input must be a
stored table or a deterministic plan that yields the same rows in the same order each time.
"""
