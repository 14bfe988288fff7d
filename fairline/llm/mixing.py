"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    when,
    xxhash64,
)

from fairline.llm.frames import SEGMENT_ROWS, AliasedFrame, columns, text_or_empty
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

# Fixed-point scale for expected copy counts, so sums are exact regardless of summation order.
UNIT = 1 << 26

Source = str | None


@dataclass(frozen=True)
class Mixture:
    """Allocation of ``budget`` times the corpus size across sources, in proportion to ``weights``.

    ``weights`` is either a mapping by source (missing sources get weight 0) or a sequence cycled
    over the sources in code point order, nulls last. Each source is capped at ``max_epochs``
    epochs, and any excess allocation is redistributed to the other sources by weight.
    """

    weights: Mapping[Source, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add a ``target`` sample size to a materialized table of ``source`` and ``source_size``.

        Iteratively redistributes the excess from capped sources until no more reach their cap. If
        all are capped, the targets fall short of the budget. Only exact totals are collected to the
        driver, so this supports any number of sources in any order.
        """
        weighted = materialize(self._weighted(sources))
        size = col("source_size")
        weight = col("weight")
        cap = size * float(self.max_epochs)
        size_per_weight = 0.0
        while True:
            is_capped = cap <= weight * size_per_weight
            total_size, capped_size, uncapped_weight = weighted.agg(
                F.sum(size),
                F.sum(when(is_capped, size).otherwise(0)),
                F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
            ).first()
            if not uncapped_weight:
                break
            next_size_per_weight = (
                self.budget * total_size - self.max_epochs * capped_size
            ) / uncapped_weight
            if next_size_per_weight <= size_per_weight:
                break
            size_per_weight = next_size_per_weight
        return weighted.select(
            "source", size, least(cap, weight * size_per_weight).alias("target")
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            lookup_data = {
                "named": pa.array(self.weights.keys(), pa.string()),
                "given": pa.array(self.weights.values(), pa.float64()),
            }
            weight_lookup = sources.sparkSession.createDataFrame(pa.table(lookup_data))
            df = sources.join(
                weight_lookup, col("source").eqNullSafe(col("named")), "left"
            )
            weight = col("given")
        else:
            with_null_flag = sources.withColumn("unnamed", col("source").isNull())
            df = with_preceding_sums(
                with_null_flag, [], ["unnamed", "source"], {"place": lit(1)}
            )
            weight_index = (col("place") % len(self.weights)).cast("int")
            weight = get(lit([float(value) for value in self.weights]), weight_index)
        return df.select(
            "source", "source_size", greatest(weight, lit(0.0)).alias("weight")
        )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(text_or_empty(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count by default), ``source_size``, ``target`` and ``copies`` columns.

    Each document's expected copy count is target / source_size. These counts are accumulated per
    source from a random offset, and a document is sampled once for each integer the running sum
    crosses, so its copy count is the expected value rounded up or down. Documents are sorted by
    size, so each source deviates from its target by less than the size of its largest document.

    Ties are broken by a seeded hash of ``keys``, so results are deterministic under any
    partitioning. Null is treated as its own source, and a null text or size counts as 0. Sources of
    size 0 are not sampled. Duplicate rows are sampled as separate documents. Other columns pass
    through, and empty input produces empty output. Large sources are summed in segments rather than
    in a single task. The source table is broadcast only if Spark finds it small enough; otherwise
    a shuffle join is used.
    """
    aliased = AliasedFrame(
        docs,
        source=col("source").cast("string"),
        size=coalesce(word_count() if size is None else size, lit(0)).cast("long"),
        draw=xxhash64(lit(seed), *keys),
    )
    sized_docs = materialize(aliased.rows)
    quotas = _compute_quotas(sized_docs, mixture)
    with_quotas = sized_docs.join(
        quotas, col("source").eqNullSafe(col("quoted_source"))
    )
    with_prefix_sums = with_preceding_sums(
        with_quotas,
        ["source"],
        ["size", "draw"],
        {"before": col("expected")},
        SEGMENT_ROWS,
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(UNIT))
    remainder = pmod(offset + col("before"), lit(UNIT))
    copies = floor((remainder + col("expected")) / UNIT).cast("int")
    return aliased.restore(
        with_prefix_sums, **columns("size", "source_size", "target"), copies=copies
    )


def mix_sources(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, repeating each row by its ``plan_mix`` count. Columns are unchanged."""
    key_cols = {"source": col("source"), "key": xxhash64("doc_id", "text")}
    aliased = AliasedFrame(docs, **key_cols, size=word_count())
    plan = plan_mix(aliased.rows, mixture, col("size"), ["key"], seed)
    replicated = plan.withColumn(
        "copy", explode(array_repeat(lit(True), col("copies")))
    )
    return aliased.restore(replicated)


def _compute_quotas(sized_docs: DataFrame, mixture: Mixture) -> DataFrame:
    sources = materialize(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    expected_copies = rint(col("target") * UNIT / greatest("source_size", lit(1))).cast(
        "long"
    )
    quotas = mixture.targets(sources).withColumn("expected", expected_copies)
    return quotas.withColumnRenamed("source", "quoted_source")
