"""Main-text extraction from web pages. The entry point is ``main_text``."""
