"""Jobs that load, validate and maintain the ledger."""
