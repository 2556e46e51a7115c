"""Session settings the jobs are designed for.

The plans rely on adaptive query execution: it picks broadcast or shuffle joins from measured sizes,
splits skewed join partitions (a path or station holding a large share of the rows), coalesces
small shuffle partitions and rebalances partitioned writes.  ``recommended_conf`` lists those
settings; ``build_session`` applies them to a new session without overriding anything the caller
or the cluster already set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for the archive jobs; ``shuffle_partitions`` is the pre-coalescing shuffle width.

    On a cluster, size it so one partition of the largest shuffle (the lines keyed by path) stays
    well inside executor memory, for example total line bytes / 128 MB; AQE then merges the small
    ones.
    """
    conf = dict(RECOMMENDED)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str = "almanac", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the recommended settings; values set in the cluster's configuration win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    explicit = spark.sparkContext.getConf()
    for key, value in recommended_conf(shuffle_partitions).items():
        if not explicit.contains(key):
            spark.conf.set(key, value)
    return spark
