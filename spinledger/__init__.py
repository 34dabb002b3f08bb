"""Batch and streaming Spark jobs for settled slot-game rounds."""

__version__ = "0.1.0"
