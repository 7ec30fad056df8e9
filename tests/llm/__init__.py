"""Tests for the corpus operators. All texts, pages and credentials used here are synthetic."""
