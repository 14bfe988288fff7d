"""Row numbering, sort order audits and repairs for range-partitioned tables.

Reading a league's files in filename order yields rows sorted by key. Paginated exports and
non-Spark readers rely on this. It also allows rows to be numbered without a sort, and the sort
order to be validated one range partition at a time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lag, struct

from fairline.operators.keyed import join_lookup
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize
from fairline.sources.tables import RANGE_COLUMN, Table
from fairline.sources.warehouse import Warehouse


def read_with_row_numbers(
    warehouse: Warehouse, table: Table, league: str | None = None
) -> DataFrame:
    """Read the table and add ``row_no``, each row's 1-based position across its league's files.

    Only per-file row counts are sorted and summed. Each row adds its index within the file to that
    offset, so rows are not shuffled as long as Spark estimates the offsets table to be small.
    """
    df = warehouse.read_placed(table, league)
    row_counts = materialize(
        df.groupBy("league", RANGE_COLUMN, "file").agg(count("*").alias("n_rows"))
    )
    prefix_sums = with_preceding_sums(
        row_counts, ["league"], [RANGE_COLUMN, "file"], {"rows_before": col("n_rows")}
    )
    offsets = materialize(prefix_sums.select("file", "rows_before"))
    row_no = col("rows_before") + col("row_in_file") + 1
    return join_lookup(df, offsets, ["file"]).select(
        *table.columns, row_no.alias("row_no")
    )


def audit_ranges(
    warehouse: Warehouse, table: Table, league: str | None = None
) -> DataFrame:
    """Return one row per non-empty range partition with its league, ``from_key`` and audit counts.

    - ``n_rows`` and ``n_files``: how much data is rewritten when one of its keys is updated;
    - ``n_misplaced``: rows whose key belongs to another partition, where upserts will look for it;
    - ``n_out_of_order``: rows whose key is less than the previous row's key in storage order.

    The table is sorted by key if the last two are 0 for every partition. Violations are usually
    caused by files copied in manually or by another tool.
    """
    df = warehouse.read_placed(table, league).withColumnRenamed(
        RANGE_COLUMN, "stored_in"
    )
    storage_order_window = Window.partitionBy("league", "stored_in").orderBy(
        "file", "row_in_file"
    )
    sort_key = struct(*table.order)
    return (
        warehouse.ranges(table, league)
        .assign(df)
        .withColumn("steps_back", sort_key < lag(sort_key).over(storage_order_window))
        .groupBy("league", "stored_in")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("row_in_file") == 0).alias("n_files"),
            count_if(col(RANGE_COLUMN) != col("stored_in")).alias("n_misplaced"),
            count_if("steps_back").alias("n_out_of_order"),
        )
        .withColumnRenamed("stored_in", RANGE_COLUMN)
    )


def restore_sort_order(warehouse: Warehouse, table: Table, league: str) -> bool:
    """Rewrite a league's data if it fails the sort order audit. Return whether it was rewritten.

    No rows are dropped or merged: duplicate keys from different files are kept as adjacent rows.
    """
    warehouse.recover(table, league)
    if (
        audit_ranges(warehouse, table, league)
        .filter("n_misplaced + n_out_of_order > 0")
        .isEmpty()
    ):
        return False
    warehouse.rewrite(table, league)
    return True
