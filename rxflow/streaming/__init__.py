"""Structured Streaming versions of the bronze load and running reports."""
