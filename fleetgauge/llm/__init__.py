"""Text corpus preparation for language model training: filtering, deduplication, scrubbing, mixing and packing.

The operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They read only the
columns they explicitly reference, so there are no restrictions on other column names.
"""
