"""Corpus preprocessing for language-model training: deduplication, filtering, scanning, scoring and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, null text is treated as empty, invalid UTF-8 bytes are decoded as replacement
characters, and empty input produces empty output. Extra columns never affect a result, regardless of their
names: reports drop them, and filters pass them through unchanged.

Nothing else in trackmill depends on this package.
"""
