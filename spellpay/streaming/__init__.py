"""Incremental pricing: streamed validation, streamed pricing and batch upserts."""
