"""Jobs that decode, inspect and repair messages."""
