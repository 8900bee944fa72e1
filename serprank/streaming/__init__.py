"""Streaming jobs over impression logs arriving as files."""
