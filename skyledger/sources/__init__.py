"""Data sources and sinks: input tables, web services, upload folders and stored tables."""
