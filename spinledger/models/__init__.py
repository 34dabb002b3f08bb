"""Models trained on the ledger: segmentation, abuse scoring, forecasting and anomaly detection."""
