"""SparkSession configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python stack trace for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``.

    Results do not depend on the session's time zone or ANSI mode, so an externally created session
    also works. Keep adaptive query execution enabled, as it handles skewed joins.
    """
    builder = SparkSession.builder.appName("fairline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
