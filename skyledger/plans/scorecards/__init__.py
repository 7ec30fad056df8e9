"""The weekly channel scorecard and its components."""
