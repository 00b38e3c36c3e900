"""Data quality checks: the quality gate that every build must pass, and detailed audits."""
