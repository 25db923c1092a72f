"""Data-quality rules for incoming files, and audits of stored tables."""
