"""Maintenance jobs for the raw price table, whose insert-only load never updates existing bars."""
