"""Data quality checks for the hourly history and the city registry."""
