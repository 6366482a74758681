"""Bronze, silver and gold layers of the daily report pipeline."""
