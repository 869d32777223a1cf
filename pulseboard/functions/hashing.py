"""Deterministic hash-derived columns: user buckets and reproducible uniform draws.

Random numbers come from hashes of stable keys and a seed, never from ``rand()``: a task
recomputed after an executor loss, or a plan evaluated twice, sees the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def md5_bucket(key: Column | str, n_buckets: int) -> Column:
    """Bucket of a key: first 8 hex digits of the MD5 of its decimal text, as an integer, mod n."""
    c = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(c.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(n_buckets)).cast("int")


def hash_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """A uniform double in [0, 1) from the keys and a seed (53 high bits of xxhash64)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
