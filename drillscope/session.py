"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job is written for: adaptive execution re-plans joins and
# shuffle sizes at runtime and splits skewed join partitions (one learner can
# hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the distinct attempts: keep it on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove reliable-checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "drillscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; for scripts and tests."""
    b = SparkSession.builder.master(master).appName(app_name)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there. The setting belongs to the cluster; this raises when it
    is missing rather than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def materialize(df):
    """Reliably checkpoint ``df`` into the shared checkpoint folder and return it.

    Used for small pre-aggregated intermediates that several outputs read: the
    input is scanned and shuffled once, lineage is cut, and a lost executor
    re-reads the checkpoint files instead of recomputing from the raw rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
