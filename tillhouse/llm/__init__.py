"""Text corpus preparation for language models: extraction, filtering, deduplication, tokenisation and packing.

Nothing else in the library depends on this package. Its built-in jobs are in :mod:`tillhouse.llm.jobs`.
"""
