"""Player outlier detection."""
