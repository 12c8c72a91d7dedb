"""Text corpus preparation for language model training: filtering, deduplication, scoring, sharding and packing.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. The rest of the library does not depend on
this package.
"""
