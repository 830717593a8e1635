"""Top-k per group that stays exact, with ties, when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, key: str, value: str, k: int, salt_buckets: int = 16,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank ``1 + #(larger values in the group)`` is at most ``k``; ties all kept.

    Ranking runs in two rounds so that a group holding most of the rows is
    not ranked in one task: rows are first ranked within (group, hash of key
    into ``salt_buckets``) and only the top ``k`` of each bucket, ties
    included, go on to the final ranking per group. The result is exact:
    every row larger than a row ranked ``k`` or better is itself within the
    top ``k`` of its bucket.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    first = salted.withColumn("__r", F.rank().over(Window.partitionBy(group, "__salt").orderBy(F.desc(value))))
    candidates = first.where(F.col("__r") <= k).drop("__r", "__salt")
    final = candidates.withColumn(rank_col, F.rank().over(Window.partitionBy(group).orderBy(F.desc(value))))
    return final.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
