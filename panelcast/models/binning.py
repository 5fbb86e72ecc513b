"""Quantile binning to find candidate split points for the boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lead,
    log,
    posexplode,
    rint,
    row_number,
    signum,
    when,
)

# Ratio between the upper and lower bound of each bucket in the logarithmic grid.
_GRID_RATIO = 1.0001


def compute_bin_edges(
    df: DataFrame, feature_cols: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Return ascending edges that split each feature into at most ``max_bins`` quantile bins.

    Rows are counted in fine logarithmic buckets (as in DDSketch, Masson et al., 2019), so the sketch
    size depends on the value range, not the row count. Counts merge exactly, so the edges do not
    depend on partitioning. Each edge is the midpoint of two observed values, so rounding error
    cannot move a value into another bin.
    """
    values = array(*(col(name).cast("double") for name in feature_cols))
    exploded_df = df.select(posexplode(values).alias("input", "value"))
    bucket = rint(log(_GRID_RATIO, F.abs("value")))
    buckets_df = exploded_df.groupBy("input", signum("value"), bucket).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )

    feature_window = Window.partitionBy("input")
    ordered_window = feature_window.orderBy("low")
    quantile = (F.sum("n").over(ordered_window) - col("n") / 2) / F.sum("n").over(
        feature_window
    )
    is_low_cardinality = count("*").over(feature_window) <= max_bins
    bucket_number = row_number().over(ordered_window)
    bin_id = when(is_low_cardinality, bucket_number).otherwise(
        floor(quantile * max_bins)
    )
    grouped_by_bin = buckets_df.withColumn("bin", bin_id).groupBy("input", "bin")
    bin_ranges_df = grouped_by_bin.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    midpoint = (col("high") / 2 + lead("low").over(ordered_window) / 2).alias("edge")

    edges: list[list[float]] = [[] for _ in feature_cols]
    for feature_idx, edge in sorted(
        bin_ranges_df.select("input", midpoint).dropna().collect()
    ):
        edges[feature_idx].append(edge)
    return edges
