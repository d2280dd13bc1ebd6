"""Corpus preparation for language model training: filtering, deduplication and packing.

No other part of the library imports this package. See `README.md` in this directory for details.
"""
