"""Game payout analysis and compliance audits."""
