"""Readers and writers: tables, CSV files, encoded examples, reports, models."""
