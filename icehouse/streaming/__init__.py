"""Structured Streaming jobs: lot ingestion, quotation requests and changes,
shrinkage admission, and running production, shrinkage and stock figures."""
