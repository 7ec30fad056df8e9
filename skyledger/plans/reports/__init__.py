"""The standard weather reports."""
