"""Readers, payload parsers and table writers."""
