"""Data governance: PII tagging and role-based access to personal data."""
