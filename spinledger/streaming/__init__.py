"""Streaming jobs that checkpoint their progress and resume after a restart."""
