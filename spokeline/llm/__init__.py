"""Training-data operators: tokens, deduplication, filtering, packing and search over text tables."""
