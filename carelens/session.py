"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for date arithmetic and AQE for runtime
# re-planning (partition coalescing, skew-join splitting).  Writes choose
# static or dynamic partition overwrite explicitly, per write.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Session settings the plans need for correct results whatever session they
# run in.  With adaptive execution on, Spark 4.1 can let a union report its
# children's hash partitioning after they were coalesced differently, and an
# aggregate above the union then skips its shuffle and splits groups.
REQUIRED_CONF = {
    "spark.sql.unionOutputPartitioning": "false",
    # Streaming state (deduplication keys, per-claim aggregates) can grow
    # with the feed; RocksDB keeps it on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Rows differ in size by orders of magnitude; batches for Python workers
    # are bounded by bytes as well as by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
DEFAULT_CONF.update(REQUIRED_CONF)


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings in ``REQUIRED_CONF`` on a running session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(app: str = "carelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream progress and lineage checkpoints below
    it, so it must be storage every executor can reach (HDFS, object store).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` adds a fresh run id."""
    root = ensure_checkpoint_dir(spark)
    pieces = [root, "carelens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)
