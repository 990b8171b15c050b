"""Training-data preparation: scoring, deduplication, cleaning, sharding and tokenising of text corpora."""
