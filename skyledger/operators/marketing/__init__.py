"""Transformations that build weekly channel scorecards from CSV uploads and platform feeds."""
