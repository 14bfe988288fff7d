import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairline.desk import Desk
from fairline.operators.series import MIN_SEGMENT_ROWS_SETTING
from fairline.session import build_session
from tests.helpers import settings

pytest.register_assert_rewrite("tests.comparison", "tests.inplay_feed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples or partial dicts."""

    def create_dataframe(schema, rows):
        struct = StructType.fromDDL(schema)
        records = [
            row if isinstance(row, dict) else dict(zip(struct.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_dataframe


@pytest.fixture
def desk(spark, tmp_path):
    return Desk.at(spark, str(tmp_path))


@pytest.fixture
def short_segments(spark):
    """Force short series to be split into segments, as the longest series are at scale."""
    with settings(spark, {MIN_SEGMENT_ROWS_SETTING: "1"}):
        yield
