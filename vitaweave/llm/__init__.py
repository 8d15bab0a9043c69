"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

The rest of the library does not import this package. See :mod:`vitaweave.llm.corpus` for how all
document operators handle nulls, duplicate rows and extra columns.
"""
