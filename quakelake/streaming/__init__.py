"""Incremental jobs on Structured Streaming: checkpointed, restartable
catch-up runs over landed files."""
