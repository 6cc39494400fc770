"""SparkSession factory with sensible defaults. The jobs also work with any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for each of the many expressions in a profile makes planning slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "pricelens", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the default config and the given overrides.

    The master and all cluster settings, including ``spark.checkpoint.dir``, come from ``spark-submit``.
    """
    conf = SparkConf().setAll(
        list((DEFAULT_SPARK_CONF | (conf_overrides or {})).items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
