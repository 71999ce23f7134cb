"""Text corpus preparation for LLM training: deduplication, filtering, redaction, mixing and archiving."""
