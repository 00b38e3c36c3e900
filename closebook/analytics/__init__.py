"""Return, risk and currency analytics beyond the dashboard metrics."""
