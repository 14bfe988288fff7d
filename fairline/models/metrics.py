"""Evaluation metrics for predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from fairline.functions.betting import AWAY, HOME, win_label
from fairline.functions.probability import cross_entropy, squared_error
from fairline.functions.thresholds import DECIMALS
from fairline.operators.keyed import GAME_KEY
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

AUC_BINS = 10_000
AUC_TOLERANCE = 0.005


def compute_probability_metrics(
    rows: DataFrame, p: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``brier``, ``log_loss`` and exact ``auc`` on each group's labelled rows.

    Tied scores count half towards the AUC, which is null unless both classes are present.
    """
    ranked_df = _ranked_scores(rows.dropna(subset=[p, y]), p, y, by)

    def mean_loss(loss_fn) -> Column:
        negative_loss, positive_loss = (
            loss_fn(col("score"), lit(label)) for label in (0, 1)
        )
        return (
            F.sum(col("negatives") * negative_loss + col("positives") * positive_loss)
            / _n_rows()
        )

    return ranked_df.groupBy(*by).agg(
        _n_rows().alias("n_rows"),
        mean_loss(squared_error).alias("brier"),
        mean_loss(cross_entropy).alias("log_loss"),
        _auc().alias("auc"),
    )


def rank_books(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each book's probability metrics for ``p_home`` and its per-league ``accuracy_rank``.

    Only games whose winner is exactly HOME or AWAY are included, since two-way odds do not price a
    draw. Books rank by ascending Brier score, with ties broken by name. The window runs over just
    one row per book.
    """
    decided_df = results.filter(col("winner").isin(HOME, AWAY))
    labelled_df = forecasts.join(decided_df, list(GAME_KEY)).withColumns(
        {"p": F.round("p_home", DECIMALS), "y": win_label(lit(HOME), col("winner"))}
    )
    rank_window = Window.partitionBy("league").orderBy(
        F.round("brier", DECIMALS), "book"
    )
    metrics_df = compute_probability_metrics(
        labelled_df, "p", "y", by=["league", "book"]
    )
    return metrics_df.withColumn("accuracy_rank", row_number().over(rank_window))


def approx_auc(
    rows: DataFrame,
    p: str,
    y: str,
    by: Sequence[str],
    bins: int = AUC_BINS,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and a histogram-based ``auc`` accurate to ``tolerance``.

    Only pairs in the same bin can be misranked, each with an error of at most 0.5, so the histogram
    also gives an error bound. Groups whose bound exceeds ``tolerance`` fall back to exact ranking.
    """
    labelled_df = rows.dropna(subset=[p, y])
    agg_exprs = [
        _n_rows().alias("n_rows"),
        F.sum("positives").alias("n_positive"),
        _auc().alias("auc"),
    ]
    is_mixed = (F.min(p) < F.max(p)).alias("is_mixed")
    histogram_df = _class_counts(labelled_df, floor(col(p) * bins), y, by, is_mixed)
    lower_bins = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_rank_error = when(col("is_mixed"), col("negatives") / 2).otherwise(0.0)
    estimates_df = materialize(
        histogram_df.withColumn(
            "negatives_below", coalesce(F.sum("negatives").over(lower_bins), lit(0))
        )
        .groupBy(*by)
        .agg(*agg_exprs, _pair_fraction(max_rank_error).alias("worst_error"))
    )
    exceeds_tol = coalesce(col("worst_error") > tolerance, lit(False))
    accepted_df = estimates_df.filter(~exceeds_tol).drop("worst_error")
    rejected_df = estimates_df.filter(exceeds_tol)
    if rejected_df.isEmpty():
        return accepted_df
    group_key = struct(*by)
    rejected_keys_df = rejected_df.select(group_key.alias("_group"))
    fallback_df = labelled_df.join(
        rejected_keys_df, group_key == col("_group"), "left_semi"
    )
    return accepted_df.union(
        _ranked_scores(fallback_df, p, y, by).groupBy(*by).agg(*agg_exprs)
    )


def _ranked_scores(rows: DataFrame, p: str, y: str, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, with the count of lower-scoring negatives."""
    counts_df = materialize(_class_counts(rows, col(p), y, by))
    return with_preceding_sums(
        counts_df, by, ["score"], {"negatives_below": col("negatives")}
    )


def _class_counts(
    rows: DataFrame, score: Column, y: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return rows.groupBy(*by, score.alias("score")).agg(
        count_if(col(y) == 1).alias("positives"),
        count_if(col(y) != 1).alias("negatives"),
        *extra_aggs,
    )


def _n_rows() -> Column:
    return F.sum(col("positives") + col("negatives"))


def _auc() -> Column:
    return _pair_fraction(col("negatives_below") + col("negatives") / 2)


def _pair_fraction(negatives_per_positive: Column) -> Column:
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_per_positive), n_pairs)
