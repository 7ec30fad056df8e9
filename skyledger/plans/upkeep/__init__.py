"""Storage and table maintenance for the hourly history."""
