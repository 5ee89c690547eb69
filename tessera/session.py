"""Session defaults and shared scratch space.

Jobs that must write intermediate files (sink round trips, catalog tables,
stream checkpoints, lineage cuts) place them under the session's checkpoint
directory, which on a cluster is the shared folder named by
``spark.checkpoint.dir``.  A local folder is only created when the session
runs with a ``local`` master and no checkpoint directory is configured.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this library on a large cluster: adaptive
# execution re-plans joins and coalesces or splits shuffle partitions from
# runtime statistics, so no job hard-codes partition counts.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running totals, late page views) kept in RocksDB on
    # local disk with changelog checkpoints, so large state does not live on
    # the JVM heap and each batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_BYTES_PER_PARTITION = 128 * 1024 * 1024
# Share of the input that is shuffled: filters and aggregates come first.
SHUFFLED_SHARE = 0.05


def shuffle_partitions_for(input_bytes: int, cores: int, shuffled_share: float = SHUFFLED_SHARE) -> int:
    """Initial shuffle partition count for ``input_bytes`` of input: enough
    partitions of about 128 MB for the share that is shuffled, at least two
    per core.  Adaptive execution coalesces the partitions that turn out
    small and splits skewed ones."""
    return max(2 * cores, math.ceil(input_bytes * shuffled_share / SHUFFLE_BYTES_PER_PARTITION))


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    Give ``input_bytes`` and ``cores`` (of the whole cluster) to size the
    shuffle partitions with :func:`shuffle_partitions_for` instead of a
    fixed ``shuffle_partitions``.  The streaming state store chosen here is
    recorded in each stream's checkpoint; a stream restarted from an
    existing checkpoint keeps the provider it started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in CLUSTER_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and input_bytes and cores:
        shuffle_partitions = shuffle_partitions_for(input_bytes, cores)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configuring one if needed.

    The directory comes from the running context or ``spark.checkpoint.dir``.
    Only a ``local`` master may fall back to a fresh local folder; a cluster
    session without a shared checkpoint directory is an error, because
    executors could not see a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
