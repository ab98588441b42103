"""Structured Streaming jobs that consume the ledger and resume from checkpoints."""
