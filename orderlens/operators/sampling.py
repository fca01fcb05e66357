"""Repeatable stratified Bernoulli sampling with inverse-probability weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniform_from_key(key: str, seed: int) -> F.Column:
    """A value in [0, 1) drawn from a hash of ``key`` and ``seed``.

    Unlike ``rand``, the draw depends only on the row's key and the seed, not
    on partitioning or task retries, so a rerun or a lost executor keeps the
    same sample.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, key: str, stratum: str, rates: dict[str, float], seed: int = 7) -> DataFrame:
    """Keep each row independently with its stratum's rate; add ``sample_weight`` = 1 / rate."""
    rate = F.lit(0.0)
    for value, p in rates.items():
        rate = F.when(F.col(stratum) == value, F.lit(float(p))).otherwise(rate)
    with_rate = df.withColumn("_rate", rate)
    kept = with_rate.where(uniform_from_key(key, seed) < F.col("_rate"))
    return kept.withColumn("sample_weight", F.lit(1.0) / F.col("_rate")).drop("_rate")
