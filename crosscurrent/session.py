"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

# These settings take effect only at session startup.
STARTUP_CONFIG = {
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh exceeds Spark's default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A job's result may depend on a checkpoint. Let Spark clean it up once the result is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# These defaults apply only if not already set by spark-submit or spark-defaults.conf.
SQL_DEFAULTS = {
    # Streaming state has no watermark to expire it, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Optimise joins on skewed series keys even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Archived JSON and string columns compress about 10x, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
}


def get_session(
    app_name: str = "crosscurrent", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and ``spark.checkpoint.dir`` come from the cluster configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONFIG | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
