"""Session settings this library is written for.

Jobs take an existing ``SparkSession``; :func:`local_session` is a convenience
for tests, benchmarks and single-machine runs.  On a cluster the same
settings belong in the cluster's configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew
# handling, and the Spark 4 datetime parser.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "refinery", extra: dict | None = None) -> SparkSession:
    """A local-mode session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(input_bytes: int, partition_bytes: int = 512 * 1024 * 1024,
                 broadcast_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Sizing for a cluster run over ``input_bytes`` of landed data.

    The largest shuffle (the order-line dedup) moves about the whole input, so
    the initial shuffle partition count is the input divided by
    ``partition_bytes`` (a sort-based window spills safely at that size);
    adaptive execution then coalesces the smaller shuffles.  Broadcasts stay
    behind the runtime size check of ``broadcast_bytes``; larger parents are
    sort-merge joined, with skewed partitions split.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
