"""Transformations from run arguments and raw API responses to the hourly table, and analytics on that table."""
