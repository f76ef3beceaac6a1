"""Ingestion jobs that apply inserts and updates to the stored tables and quarantine rejected rows."""
