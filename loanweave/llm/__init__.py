"""Text preprocessing for LLM training: filtering, deduplication, search, mixing and tokenization."""
