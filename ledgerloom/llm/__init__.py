"""Training-data operators: scoring, tokenizing, deduplicating, searching and packing text corpora."""
