"""Composed plans: the reconciliation pipeline, whole runs and ready-made reports."""
