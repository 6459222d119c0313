"""Seeded, partitioning-independent train/test split.

Spark's ``randomSplit`` depends on how rows are partitioned, so the same seed
can move rows between sides after a repartition.  Hashing a key instead puts
each row on a side that depends on the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10000


def split_bucket(key: str | Column, seed: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod 10,000.

    Null keys give a null bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (value % F.lit(SPLIT_BUCKETS)).cast("int")


def split_side(key: str | Column, seed: int = 100, share: float = 0.7,
               train: str = "train", test: str = "test") -> Column:
    """'train' when the bucket falls under share x 10,000 or the key is null, else 'test'."""
    bucket = split_bucket(key, seed)
    cut = int(round(share * SPLIT_BUCKETS))
    return F.when(bucket.isNull() | (bucket < F.lit(cut)), F.lit(train)).otherwise(F.lit(test))
