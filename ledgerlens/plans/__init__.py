"""Runnable jobs: read a folder of ledger tables, run a report, store it."""
