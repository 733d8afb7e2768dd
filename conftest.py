"""Fixtures for all tests below this folder."""

from tests.support import duck, sf_dir, small_dir, spark

__all__ = ["duck", "sf_dir", "small_dir", "spark"]
