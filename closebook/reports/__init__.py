"""Datasets for the dashboard charts."""
