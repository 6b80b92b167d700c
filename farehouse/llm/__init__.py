"""Operators that prepare a text corpus for language model training. See ``README.md`` in this folder for an overview.

Documents are rows with ``doc_id`` and ``text`` columns. Invalid UTF-8 bytes are replaced with U+FFFD.
"""
