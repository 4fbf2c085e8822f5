"""Structured Streaming versions of the loads: tables arriving as streams of files."""
