"""Running multiple sinks and config-driven sinks."""
