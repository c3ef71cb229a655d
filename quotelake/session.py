"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured shuffle sizes (a small side becomes a broadcast, a skewed
# partition is split) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quotelake", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with its settings except for ``conf``; ``spark`` itself keeps its own."""
    other = spark.newSession()
    for key, value in {**dict(spark.conf.getAll), **conf}.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. When the
    session has none, a folder under the SQL warehouse (which every executor
    can reach) is used and installed as the checkpoint folder.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_quotelake_work"
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stable_dir(spark: SparkSession, name: str) -> str:
    """A fixed folder under the shared working folder, for outputs that each
    run replaces (published tables, exports)."""
    return f"{work_root(spark)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared working folder for one job run."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage
    (reliable checkpoint: it survives the loss of the executors that
    computed it).

    The frame is persisted (memory, spilling to disk) while the checkpoint is
    written: an eager checkpoint runs one job to compute the rows and another
    to write them, and without the cache the second would compute them again.
    """
    work_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
