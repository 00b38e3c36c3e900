"""Scheduled jobs: the raw load, the nightly pipeline, and the catch-up load after downtime."""
