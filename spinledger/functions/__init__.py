"""Column expressions for JSON values, monetary amounts, timestamps and keys."""
