"""Preparation of language-model training data: filtering, deduplication,
mixing, tokenization and chat formatting of document tables.
"""
