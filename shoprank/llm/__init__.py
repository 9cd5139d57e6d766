"""Preparation of text corpora for language-model training: filtering, deduplication, personal
data, tokens, scoring and packing, each as a Spark job over a table of documents."""
