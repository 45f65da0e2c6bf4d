"""Readers for raw input, and readers and writers for stored tables."""
