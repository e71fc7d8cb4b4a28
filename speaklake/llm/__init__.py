"""Operators that prepare text for training language models: deduplication, decontamination, mixing, filters, shards."""
