"""Structured Streaming jobs that keep the ledger current."""
