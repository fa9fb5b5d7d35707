"""Training-data operators: deduplication, scoring, search, sharding, mixing and tokenising of text."""
