"""Near-duplicate vector detection using an inverted multi-index. The entry point is the ``dedup`` module."""
