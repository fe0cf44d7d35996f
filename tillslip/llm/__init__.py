"""Preparing text corpora for language-model training: fingerprints, shuffled
shards, near-duplicate joins, quality and toxicity scores, repeated passages,
personal data, secrets, benchmark leaks and tokens.

Every operator takes a DataFrame with at least ``doc_id`` and ``text``; the
functions in ``queries`` apply them to a folder's ``documents`` table.
"""
