"""Reproducible randomness from a keyed hash.

Spark's ``rand(seed)`` depends on how rows are partitioned, so two writes of
one lineage can disagree.  Every random choice in this package is instead a
function of ``seed | purpose | key...``: the first 60 bits of its MD5 digest,
read as a non-negative bigint.  The same value is available in any SQL
engine with ``md5`` (for DuckDB: ``('0x' || substr(md5(k), 1, 15))::bigint``),
which lets tests check sampled outputs exactly.

Keys must be non-null, because ``concat_ws`` skips nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def hash_key(seed: int, purpose: str, *keys) -> Column:
    """The text that is hashed: ``seed|purpose|key1|key2...``."""
    return F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_part(k) for k in keys])


def keyed_hash(seed: int, purpose: str, *keys) -> Column:
    """Non-negative 60-bit bigint drawn from ``md5(seed|purpose|keys)``."""
    digest = F.md5(hash_key(seed, purpose, *keys))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_fold(seed: int, purpose: str, folds: int, *keys) -> Column:
    """Integer fold in ``0..folds-1``, uniform and independent per key."""
    return F.pmod(keyed_hash(seed, purpose, *keys), F.lit(folds)).cast("int")
