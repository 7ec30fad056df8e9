"""Analysis, benchmarking and forecasting of channel performance."""
