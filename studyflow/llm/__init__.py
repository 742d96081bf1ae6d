"""Operators that turn a raw text corpus into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``; vector operators read
``vec_id``. Words are delimited by ASCII whitespace, and null text is treated as empty. When an
operator passes input columns through, its output columns overwrite any with the same name. No
other columns are read, regardless of their names.
"""
