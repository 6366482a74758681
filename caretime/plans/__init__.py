"""Batch jobs that build stored tables and keep them up to date."""
