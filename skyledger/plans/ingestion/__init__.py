"""The weather ingestion pipeline and its individual stages."""
