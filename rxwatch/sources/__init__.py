"""Readers and writers for the prescription, payment, exclusion and summary sources."""
