"""Training-data operators: quality, deduplication, filtering, formatting and packing of text corpora."""
