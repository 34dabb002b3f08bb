"""Publishing rounds to topics."""
