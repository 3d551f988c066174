"""Structured Streaming forms of the feed jobs: landed files in, checkpointed and restartable."""
