"""Weather impact on campaign performance."""
