"""Incremental jobs: running totals over arriving files and idempotent batch merges."""
