"""Text preprocessing for language model training: filtering, deduplication, formatting and packing."""
