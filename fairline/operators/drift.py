"""Feature drift monitoring for model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    sort_array,
    struct,
    trunc,
    year,
)

from fairline.functions.thresholds import DECIMALS
from fairline.functions.times import utc_date
from fairline.operators.keyed import join_lookup
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

DRIFT_BINS = 10
FEATURE_YEAR_KEY = ("league", "feature", "year")


def compute_feature_drift(
    df: DataFrame,
    features: Sequence[str],
    time_col: str = "ts_utc",
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute the population stability index, ``psi``, per league, feature and UTC month.

    The baseline is the league's previous calendar year, binned at its exact quantiles, with values
    rounded to nine decimals. Bin counts are smoothed by adding 0.5, so that empty bins contribute.
    Without a baseline ``psi`` is null. A value above 0.25 is the usual signal to retrain.
    """
    month = trunc(utc_date(col(time_col)), "month").alias("month_start")
    feature_cols = [F.round(name, DECIMALS).alias(name) for name in features]
    rounded = df.select("league", month, *feature_cols)
    values = rounded.unpivot(
        ["league", "month_start"], list(features), "feature", "value"
    )
    values = materialize(values.dropna().withColumn("year", year("month_start")))
    baselines = _quantiles(values, bins).withColumn("year", col("year") + 1)

    bin_edges = [col("cuts")[i] for i in range(bins - 1)]
    bin_no = sum((edge["value"] < col("value")).cast("int") for edge in bin_edges)
    bin_counts = array(*[count_if(col("bin_no") == i) for i in range(bins)])
    monthly_counts = (
        join_lookup(values, baselines, FEATURE_YEAR_KEY, "left")
        .withColumn("bin_no", bin_no)
        .groupBy(*FEATURE_YEAR_KEY, "month_start")
        .agg(F.count("*").alias("n_rows"), bin_counts.alias("counts"))
    )

    def smoothed_fraction(count: Column, total_col: str) -> Column:
        return (count + 0.5) / (col(total_col) + bins / 2)

    cum_counts = [lit(0), *[edge["n_up_to"] for edge in bin_edges], col("n_baseline")]
    actual = [smoothed_fraction(col("counts")[i], "n_rows") for i in range(bins)]
    expected = [
        smoothed_fraction(cum_counts[i + 1] - cum_counts[i], "n_baseline")
        for i in range(bins)
    ]
    psi = sum((a - e) * log(a / e) for a, e in zip(actual, expected))
    return monthly_counts.join(baselines, list(FEATURE_YEAR_KEY), "left").select(
        "league",
        "feature",
        "month_start",
        "n_rows",
        coalesce("n_baseline", lit(0)).alias("n_baseline"),
        psi.alias("psi"),
    )


def _quantiles(values: DataFrame, bins: int) -> DataFrame:
    """Compute the exact quantile bin edges, ``cuts``, per league, feature and year.

    The k-th edge is the smallest value whose cumulative fraction of rows reaches ``k / bins``.
    """
    counts = materialize(values.groupBy(*FEATURE_YEAR_KEY, "value").count())
    totals = counts.groupBy(*FEATURE_YEAR_KEY).agg(F.sum("count").alias("n_baseline"))
    ranked = with_preceding_sums(
        counts, FEATURE_YEAR_KEY, ["value"], {"n_below": col("count")}
    )
    cum_count = (col("n_below") + col("count")).alias("n_up_to")

    def count_full_bins(n_rows: Column) -> Column:
        return call_function("div", n_rows * bins, col("n_baseline")).cast("int")

    n_edges = count_full_bins(cum_count) - count_full_bins(col("n_below"))
    edge_array = array_repeat(struct("value", cum_count), n_edges)
    edges = join_lookup(ranked, totals, FEATURE_YEAR_KEY).withColumn(
        "cut", explode(edge_array)
    )
    sorted_edges = sort_array(collect_list("cut")).alias("cuts")
    return materialize(edges.groupBy(*FEATURE_YEAR_KEY, "n_baseline").agg(sorted_edges))
