"""Readers and writers: logs, the ledger, the key-value store and stored tables."""
