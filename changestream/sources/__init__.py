"""Readers and writers for the feed's tables and files."""
