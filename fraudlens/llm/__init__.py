"""Preparation of text corpora for language-model training: filtering, deduplication, mixing and tokenizing."""
