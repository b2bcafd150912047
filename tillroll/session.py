"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that every job in the library relies on or benefits from:
# adaptive execution coalesces small shuffle partitions and splits skewed
# ones; wall-clock timestamps are read as TIMESTAMP_NTZ, and a UTC session
# keeps any timestamp arithmetic free of daylight-saving jumps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when it is None. ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether a folder for checkpoints is configured."""
    return bool(spark.sparkContext.getCheckpointDir()
                or spark.conf.get("spark.checkpoint.dir", None))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. It must
    be a shared file system visible to every executor, never a local disk.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and streaming state")
    return value.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder, for a
    job's intermediate or demonstration output."""
    import uuid
    return f"{checkpoint_dir(spark)}/tillroll-work/{name}-{uuid.uuid4().hex}"
