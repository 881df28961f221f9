"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of every expression triples the time it takes to build a scoring plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which codegen could exceed with very many segments.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the spark-submit or spark-defaults.conf value."""
    builder = SparkSession.builder.appName("shelfcast").config(map=SPARK_CONF)
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )
