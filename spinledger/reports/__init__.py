"""Read-only reports on the log, its consumers, payouts and players."""
