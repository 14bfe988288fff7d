"""Convert raw documents to token ids: filter, deduplicate, remove repeats, mix and encode.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, including extra ones. Empty input yields empty output, and
long texts are never truncated. Stages that use Python workers limit the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from fairline.llm.bpe import decode, encode
from fairline.llm.frames import AliasedFrame, columns, limit_arrow_batch_size
from fairline.llm.mixing import mix_sources
from fairline.llm.near_duplicates import drop_near_duplicates
from fairline.llm.quality import filter_by_quality
from fairline.llm.queries import (
    MIXTURE,
    QUALITY_THRESHOLD,
    load_multilingual_ranks,
    train_quality_model,
    read_table,
    token_digests,
)
from fairline.llm.repeats import remove_repeats
from fairline.sources.scratch import create_scratch_dir, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects or that contain no words.

    The model is trained on the labelled documents in ``sf_dir``. The filter depends only on the
    text, so duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last).

    Identical rows count as duplicates. Null, empty and blank texts are deduplicated as one group.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped; texts that were already null or empty are
    kept. Rows sharing an id are not deduplicated against each other, and null ids sort last.
    """
    limit_arrow_batch_size(spark)
    aliased = AliasedFrame(docs, **columns("doc_id", "text"))
    deduped_df = remove_repeats(aliased.rows.drop(aliased.column_of("text")))
    retained_df = deduped_df.filter((col("kept_text") != "") | (size("removed") == 0))
    n_chars = length("kept_text").cast("long")
    return aliased.restore(retained_df, text=col("kept_text"), n_chars=n_chars)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, using each row at most twice.

    Duplicate rows count separately. Texts without words do not contribute to their source's size.
    """
    return mix_sources(docs, MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a digest of the decoded text.

    Null texts produce no tokens. Duplicate rows are encoded separately.
    """
    limit_arrow_batch_size(spark)
    ranks = load_multilingual_ranks()
    encoded_df = encode(docs.select("doc_id", "text", "lang", "source"), ranks).drop(
        "text"
    )
    return decode(encoded_df, ranks).select(
        "doc_id", *token_digests(), "lang", "source", "ids"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_dir(spark, name)}/rows"
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
