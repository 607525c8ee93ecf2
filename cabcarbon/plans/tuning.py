"""Session settings sized to the data, for the deployment that builds the session.

The operators set no session configuration themselves.  A deployment sizes
shuffles to the data instead: enough shuffle partitions that each holds about
``target_partition_bytes`` (adaptive execution then merges small ones and
splits skewed ones), input splits of the same size, and a disk-backed state
store for the streaming jobs, whose de-duplication state grows with the
number of distinct trips.
"""

from __future__ import annotations

import math

_MB = 1024 * 1024
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(
    input_bytes: int, total_cores: int, *, target_partition_bytes: int = 256 * _MB
) -> dict[str, str]:
    """Spark settings for reading ``input_bytes`` of trip files on ``total_cores`` executor cores."""
    if input_bytes < 0 or total_cores < 1:
        raise ValueError("input_bytes must be >= 0 and total_cores >= 1")
    by_size = math.ceil(input_bytes / target_partition_bytes)
    # At least two waves of tasks, and a whole number of waves.
    partitions = max(2 * total_cores, math.ceil(by_size / total_cores) * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
