"""Spark pipelines for hotel front desk data: ingestion, desk entries, bookings, billing, reports."""

__version__ = "0.1.0"
