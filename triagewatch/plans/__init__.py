"""Whole jobs: batch scoring run, export ingestion, model training and the reporting refresh."""
