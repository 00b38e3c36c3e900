"""Staging and mart models, implemented as DataFrame transformations."""
