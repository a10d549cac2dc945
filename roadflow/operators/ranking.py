"""Exact ranks and rank thresholds, computed from value counts so that ties add no extra work."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from roadflow.operators.joins import broadcast_if_small, skew_safe_join, salted_join
from roadflow.operators.ordering import with_running_totals, sum_preceding
from roadflow.runtime import checkpoint

FASTEST_FRACTION = Fraction(1, 5)

# The natural log of a positive double spans fewer than 1,500 units, which bounds the bin count.
_BINS_PER_LOG_UNIT = 512


def rank_distinct_values(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and value, with ``rows``, ``rows_before`` and ``rows_total``."""
    value_counts = df.groupBy(*by, value_col).agg(count("*").alias("rows"))
    return with_running_totals(value_counts, ["rows"], value_col, by)


def with_percent_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``rank``, the fraction of all other rows with a smaller value in ``value_col``."""
    percent_rank = try_divide("rows_before", col("rows_total") - 1)
    ranks = rank_distinct_values(df, value_col).withColumn(
        "rank", coalesce(percent_rank, lit(0.0))
    )
    return salted_join(df, ranks, [value_col], "rows").select(*df.columns, "rank")


def reaches_percent_rank(rows_below: Column, quantile: Fraction) -> Column:
    """Check whether a value with ``rows_below`` smaller rows has a percent rank >= ``quantile``."""
    scaled_min_rows = (col("rows_total") - 1) * quantile.numerator
    return (rows_below > 0) & (rows_below * quantile.denominator >= scaled_min_rows)


def _log_bin(value_col: str) -> Column:
    return floor(log(value_col) * _BINS_PER_LOG_UNIT).alias("bin")


def _histogram(
    binned_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group and bin, with ``rows``, ``rows_before`` and ``rows_total``."""
    group_window = Window.partitionBy(*by)
    return (
        binned_df.groupBy(*by, "bin")
        .agg(F.sum("rows").alias("rows"), *aggregates)
        .withColumn("rows_before", sum_preceding("rows", group_window.orderBy("bin")))
        .withColumn("rows_total", F.sum("rows").over(group_window))
    )


def rank_threshold(
    df: DataFrame,
    value_col: str,
    quantile: Fraction = FASTEST_FRACTION,
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Find each group's smallest positive value whose percent rank is at least ``quantile``.

    Returns ``threshold`` with ``below_rows`` (at or below it) and ``above_rows``. Groups in which
    no value reaches the quantile are omitted. The result is exact: a histogram narrows the search
    to two candidate bins, and only the values in those bins are ranked individually. Each row of
    ``df`` counts as ``weight`` rows.
    """
    binned_df = df.select(
        *by, value_col, _log_bin(value_col), lit(weight).alias("rows")
    )
    bins = _bins_around_threshold(binned_df, quantile, by)
    # Without grouping keys there are at most two candidate bins, so broadcasting is always safe.
    candidates = skew_safe_join(
        binned_df, broadcast_if_small(bins) if by else broadcast(bins), [*by, "bin"]
    )
    value_counts = candidates.groupBy(*by, value_col, "rows_skipped", "rows_total").agg(
        F.sum("rows").alias("ties")
    )
    rows_below = col("rows_skipped") + col("ties_before")
    rows_at_or_below = rows_below + col("ties")
    return (
        with_running_totals(value_counts, ["ties"], value_col, by)
        .filter(reaches_percent_rank(rows_below, quantile))
        .groupBy(*by)
        .agg(
            F.min(value_col).alias("threshold"),
            F.min(rows_at_or_below).alias("below_rows"),
            F.max(col("rows_total") - rows_at_or_below).alias("above_rows"),
        )
        .filter(col("threshold").isNotNull())
    )


def _bins_around_threshold(
    binned_df: DataFrame, quantile: Fraction, by: Sequence[str]
) -> DataFrame:
    """Return the first two bins that reach ``quantile``, with the count of rows preceding them."""
    bin_window = Window.partitionBy(*by).orderBy("bin")
    return (
        _histogram(binned_df, by)
        .filter(reaches_percent_rank(col("rows_before") + col("rows"), quantile))
        .withColumn("place", row_number().over(bin_window))
        .withColumn("rows_skipped", first("rows_before").over(bin_window))
        .filter(col("place") <= 2)
        .select(*by, "bin", "rows_skipped", "rows_total")
    )


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    relative_error: float,
) -> DataFrame:
    """Return each group's ``vehicles`` count and the named quantiles of a positive column.

    Each result is a value from the group, with a rank error of at most ``relative_error`` times
    the row count, plus one. Histograms merge across any number of tasks, and the minimum or
    maximum of the quantile's bin is usually accurate enough. Values are ranked individually only
    in bins that are too dense for that.
    """
    binned_df = df.select(*by, value_col, _log_bin(value_col), lit(1).alias("rows"))
    target_rank = greatest(ceil(col("share") * col("rows_total")), lit(1))
    rank_in_bin = col("place")
    tolerance = relative_error * col("rows_total") + 1
    estimate = when(
        (rank_in_bin <= tolerance) | (col("least") == col("most")), col("least")
    ).when(col("rows") - rank_in_bin <= tolerance, col("most"))
    bins = checkpoint(
        _histogram(
            binned_df,
            by,
            F.min(value_col).alias("least"),
            F.max(value_col).alias("most"),
        )
        .withColumn("share", explode(lit(list(quantiles.values()))))
        .withColumn("place", target_rank - col("rows_before"))
        .filter(rank_in_bin.between(1, col("rows")))
        .select(*by, "share", "rows_total", "bin", "place", estimate.alias(value_col))
    )
    resolved_df = bins.dropna(subset=value_col)
    dense_bins = bins.filter(col(value_col).isNull()).drop(value_col)
    if not dense_bins.isEmpty():
        candidates = skew_safe_join(
            binned_df, broadcast_if_small(dense_bins), [*by, "bin"]
        )
        value_counts = candidates.groupBy(*bins.columns).agg(count("*").alias("ties"))
        ranked_df = with_running_totals(
            value_counts, ["ties"], value_col, [*by, "share"]
        )
        is_target_rank = (rank_in_bin - col("ties_before")).between(1, col("ties"))
        resolved_df = resolved_df.union(
            ranked_df.filter(is_target_rank).select(*bins.columns)
        )
    quantile_cols = [
        F.min(when(col("share") == quantile, col(value_col))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return resolved_df.groupBy(*by, col("rows_total").alias("vehicles")).agg(
        *quantile_cols
    )


def approx_rank_thresholds(
    df: DataFrame,
    value_col: str,
    quantile: Fraction = FASTEST_FRACTION,
    relative_error: float = 0.0009,
) -> DataFrame:
    """Approximate the rank threshold per sensor and overall (null ``sensor_id``)."""
    scopes = [
        struct(lit(sensor).alias("sensor_id")) for sensor in (col("sensor_id"), None)
    ]
    exploded_df = df.withColumn("scope", explode(array(*scopes)))
    thresholds = approx_quantiles(
        exploded_df,
        value_col,
        {"threshold": float(quantile)},
        ["scope"],
        relative_error,
    )
    return thresholds.select("scope.sensor_id", "vehicles", "threshold")


def assign_segment(value_col: str, threshold: Column) -> Column:
    """Return 'above' if the value exceeds the threshold, else 'below'; null if either is null."""
    return when(col(value_col) > threshold, "above").when(
        col(value_col) <= threshold, "below"
    )
