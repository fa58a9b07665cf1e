"""MinHash signatures of sets and locality-sensitive band keys.

A set's signature holds, for each of ``n_hashes`` seeded 64-bit hashes, the
minimum hash over its members.  It is computed as ``n_hashes`` plain ``min``
aggregates over (set, member) rows, so a set with a huge number of members
costs one partial aggregate per partition rather than a collected list.
Two signatures agree at a position with probability equal to the Jaccard
similarity of the sets.

Band keys hash ``rows_per_band`` consecutive signature positions; sets with
Jaccard ``s`` share at least one of ``n_bands`` keys with probability
``1 - (1 - s**r)**b``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_hash(member: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("int"), F.col(member))


def signatures(pairs: DataFrame, key: str, member: str, n_hashes: int) -> DataFrame:
    """(key, member) rows -> (key, n_members, signature array of ``n_hashes`` longs)."""
    distinct = pairs.select(key, member).where(F.col(key).isNotNull() & F.col(member).isNotNull()).distinct()
    return distinct_signatures(distinct, key, member, n_hashes)


def distinct_signatures(pairs: DataFrame, key: str, member: str, n_hashes: int, mark: Column | None = None) -> DataFrame:
    """The signatures of distinct (key, member) rows without nulls.

    With ``mark``, a condition on the member, the lowest bit of each hash tells whether it
    holds for the member with the minimum (``is_marked``).
    """
    def value(seed):
        full = member_hash(member, seed)
        return full if mark is None else full.bitwiseAND(F.lit(-2)).bitwiseOR(mark.cast("bigint"))

    aggs = [F.min(value(i)).alias(f"_h{i}") for i in range(n_hashes)]
    per_key = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n_members"), *aggs)
    return per_key.select(key, "n_members", F.array(*[f"_h{i}" for i in range(n_hashes)]).alias("signature"))


def is_marked(value: Column) -> Column:
    """Whether a minimum hash is that of a marked member."""
    return value.bitwiseAND(F.lit(1)) == 1


def band_keys(signed: DataFrame, key: str, n_bands: int, rows_per_band: int) -> DataFrame:
    """One row per (key, band): ``band_key`` hashes the band index and its signature slice."""
    bands = [F.xxhash64(F.lit(b).cast("int"), F.slice("signature", b * rows_per_band + 1, rows_per_band))
             for b in range(n_bands)]
    return signed.select(key, F.explode(F.array(*bands)).alias("band_key"))


def agreement(left: str, right: str) -> Column:
    """Share of positions where two equal-length signatures agree (estimated Jaccard)."""
    same = F.zip_with(F.col(left), F.col(right), lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) / F.size(F.col(left))
