"""Monitoring for ingestion runs and the data they load."""
