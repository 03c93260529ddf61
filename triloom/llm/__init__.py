"""Prepare text corpora for training language models: filter, deduplicate, redact and tokenise."""
