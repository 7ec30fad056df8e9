"""Pattern analysis and modelling of the hourly weather history."""
