"""Bounded-memory estimates: heavy hitters, distinct counts and quantiles.

All three are mergeable sketches that Spark aggregates partially per task, so the memory per
task and the data shuffled per key are bounded by the sketch size, not by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame,
    item: str,
    min_share: float,
    report_share: float,
    candidates: int = 1000,
    tracked: int = 100_000,
    buckets: int = 64,
    name: str = "est_cnt",
) -> DataFrame:
    """Items whose estimated frequency is at least ``report_share`` of all items.

    A frequent-items sketch tracking ``tracked`` items is built per task and merged as a tree:
    every task's sketch lands in one of ``buckets`` groups (by its partition number), each group
    is combined by one reducer, and only the ``buckets`` group sketches meet in the final task,
    so no task merges more than about (tasks / buckets) or ``buckets`` sketches. The item total
    is exact. The count error shrinks as ``tracked`` grows; with the default it is far below
    0.1% of the total. Items with a true share of at least ``min_share`` clear ``report_share``
    (set between ``min_share`` and the lowest share you must exclude) once the error is
    subtracted. ``candidates`` must be at least ``1 / report_share`` so that no item above the
    threshold is cut off.
    """
    if candidates * report_share < 1:
        raise ValueError("candidates must be at least 1 / report_share")
    if report_share > min_share:
        raise ValueError("report_share must not exceed min_share")
    bucket = F.pmod(F.spark_partition_id(), F.lit(buckets)).alias("_bucket")
    per_bucket = df.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate(`{item}`, {int(tracked)})").alias("_sketch"),
    )
    merged = per_bucket.agg(
        F.sum("_n").alias("_total"),
        F.expr(f"approx_top_k_combine(_sketch, {int(tracked)})").alias("_sketch"),
    )
    top = merged.select("_total", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {int(candidates)})")).alias("_hit"))
    return top.where(F.col("_hit.count") >= F.col("_total") * F.lit(report_share)).select(
        F.col("_hit.item").alias(item), F.col("_hit.count").cast("bigint").alias(name)
    )


def _task_bucket(buckets: int) -> Column:
    """Which of ``buckets`` first-level groups a task's partial sketch joins (by partition number)."""
    return F.pmod(F.spark_partition_id(), F.lit(buckets)).alias("_bucket")


def distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 14, buckets: int = 64
) -> DataFrame:
    """Per group of ``keys``: ``rows`` (exact) and ``distinct``, a HyperLogLog estimate of distinct ``value``.

    Sketches are built per task and merged in two levels, first within (group, bucket), then
    per group, so a hot group is not merged from every task's sketch in one place. With
    ``lg_k=14`` the relative standard error is below 1%; small groups are counted exactly.
    """
    first = df.groupBy(*keys, _task_bucket(buckets)).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"hll_sketch_agg(`{value}`, {int(lg_k)})").alias("_sketch"),
    )
    return first.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(_sketch))").cast("double").alias("distinct"),
    )


def quantiles_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    k: int = 2000,
    buckets: int = 64,
) -> DataFrame:
    """Per group of ``keys``: ``rows`` (exact) and ``quantiles``, an array of KLL quantile estimates.

    ``value`` must be an integer column. A quantile q is the value at rank ceil(q n); with
    ``k=2000`` the rank error is a small fraction of one percent of n. Sketches merge in two
    levels as in :func:`distinct_per_group`.
    """
    first = df.groupBy(*keys, _task_bucket(buckets)).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"kll_sketch_agg_bigint(CAST(`{value}` AS BIGINT), {int(k)})").alias("_sketch"),
    )
    ranks = ", ".join(f"{float(q)}D" for q in quantiles)
    return first.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.expr(f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(_sketch, {int(k)}), array({ranks}))").alias(
            "quantiles"
        ),
    )
