"""DataFrame size estimates and the session settings they are compared against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes``, the most that one task reads."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_sql_conf(spark: SparkSession):
    """Return the typed ``SQLConf``, since ``spark.conf`` returns unparsed sizes such as ``10m``."""
    return spark._jsparkSession.sessionState().conf()
