"""Column expressions for timestamps, range strings and free text."""
