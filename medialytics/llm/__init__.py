"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

The rest of the library does not depend on this package. Documents are DataFrames with an integer ``doc_id``
and a ``text`` column; vectors have an integer ``vec_id``.

Every operator returns an empty result for empty input, processes texts of any length without truncation, and is
unaffected by extra columns, regardless of their names. Each operator documents how it handles nulls, ties and
duplicate rows.
"""
