"""Session settings for running the panel jobs on a cluster.

The jobs rely on adaptive query execution: it broadcasts data-derived dimension
tables once their real size is known, coalesces small shuffle partitions, and
splits skewed ones (one indicator or edition can hold a third of all rows).
"""

from __future__ import annotations

_MIB = 1 << 20


def recommended_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Spark settings sized for a cluster with `total_cores` executor cores.

    Shuffle partitions start at three per core; adaptive execution then merges
    them toward 128 MiB each and splits any partition five times larger than the
    median.  Scan splits are 256 MiB of Parquet, which after column pruning decode
    to well under an executor core's share of memory.  `input_bytes` (the fact
    table's size) raises the partition count when the data would otherwise give
    shuffle partitions far above the advisory size.
    """
    partitions = max(8, 3 * int(total_cores))
    if input_bytes:
        partitions = max(partitions, int(input_bytes // (512 * _MIB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * _MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * _MIB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * _MIB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
