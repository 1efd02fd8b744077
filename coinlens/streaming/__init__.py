"""Structured Streaming jobs over arriving transactions and ledger text."""
