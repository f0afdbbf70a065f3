"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text` column. All operators treat null text as
empty and return empty output for empty input. Operators that add columns overwrite columns of the
same name and preserve the rest. Operators that return a report ignore extra columns.
"""
