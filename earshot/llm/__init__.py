"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Document tables have ``doc_id`` and ``text``; page tables
have ``page_id``, ``url`` and ``html``. Nothing else in Earshot depends on this package.
"""
