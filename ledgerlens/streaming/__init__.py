"""Structured Streaming variants that keep totals, views and alerts current."""
