"""Readers and writers: Parquet and CSV exports, spreadsheet workbooks, report datasets."""
