"""Storage locations for job inputs and outputs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fairline.models.store import ModelStore
from fairline.sources.scratch import create_scratch_dir
from fairline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Desk:
    """Storage layout for a betting desk. Each directory can be on any file system Spark can access.

    ``vendors`` has one directory of raw CSV files per league. ``reports`` holds JSON summaries.
    """

    vendors: str
    warehouse: Warehouse
    models: ModelStore
    reports: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        vendors: str | None = None,
        warehouse: str | None = None,
        models: str | None = None,
        reports: str | None = None,
        range_size: int = Warehouse.range_size,
    ) -> "Desk":
        """Create a desk with its directories under ``root``, unless individually overridden."""
        return cls(
            vendors or f"{root}/vendors",
            Warehouse(spark, warehouse or f"{root}/warehouse", range_size),
            ModelStore(spark, models or f"{root}/models"),
            reports or f"{root}/reports",
        )

    @classmethod
    def temporary(cls, spark: SparkSession, keep: bool = False) -> "Desk":
        """Create an empty desk in shared scratch storage, deleted on exit unless ``keep`` is set."""
        return cls.at(spark, create_scratch_dir(spark, "desk", keep))

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def vendor_folder(self, league: str) -> str:
        return f"{self.vendors}/{league}"
