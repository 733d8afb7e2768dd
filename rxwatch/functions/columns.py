"""Scalar column helpers built only from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation share of the split expressed on the first 8 hex digits of md5:
# 0x4ccccccd / 2**32 is 30% of the hash range.
VALID_HASH_BOUND = "4ccccccd"
SPLIT_SEED = 42


def log10p1(c: Column) -> Column:
    """log10(x + 1); null for x <= -1 and for null x."""
    return F.when(c > -1, F.log10(c + F.lit(1.0)))


def split_of(npi: Column, seed: int = SPLIT_SEED, valid_bound: str = VALID_HASH_BOUND) -> Column:
    """'valid' or 'train' from md5 of '<seed>:<npi>'; depends on nothing but the id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), npi.cast("string")))
    return F.when(F.substring(digest, 1, 8) < F.lit(valid_bound), F.lit("valid")).otherwise(
        F.lit("train"))


def safe_ratio(num: Column, den: Column, default=None) -> Column:
    """num / den, or ``default`` (null unless given) when den is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def as_double(c: Column) -> Column:
    return c.cast("double")
