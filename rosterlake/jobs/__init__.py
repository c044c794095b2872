"""Batch jobs that populate a warehouse: setup, ingest, bronze, silver and gold."""
