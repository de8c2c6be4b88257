"""Structured Streaming versions of the ledger load and live reports."""
