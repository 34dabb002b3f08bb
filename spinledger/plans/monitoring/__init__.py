"""Jobs that monitor the health of the publisher, the log and its consumers."""
