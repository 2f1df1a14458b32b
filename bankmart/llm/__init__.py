"""Preparing text corpora for language-model training: counting tokens,
archiving pages, filtering, deduplicating, decontaminating, mixing and
sharding documents, and formatting conversations."""
