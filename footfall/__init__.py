"""Footfall: ingestion, warehousing, quality checks and analytics for web store events."""

__version__ = "0.1.0"
