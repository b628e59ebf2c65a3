"""Structured Streaming forms of request validation, RFM scoring and credit decisions."""
