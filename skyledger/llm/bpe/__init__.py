"""Streaming byte-pair encoding (BPE) and decoding. ``codec`` is the entry point."""
