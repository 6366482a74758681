"""Readers for raw tables and storage for derived tables."""
