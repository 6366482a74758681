"""Spark pipelines for calculating each parent's daily childcare time."""
