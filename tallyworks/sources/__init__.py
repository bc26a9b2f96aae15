"""Utilities for reading input with explicit schemas and writing results."""
