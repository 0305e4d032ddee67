"""Session helpers: a local session for development runs and the shared
scratch folder that jobs use to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "martwright") -> SparkSession:
    """A local session configured like the production one, for tests and benches.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    joins whose runtime size is under the broadcast threshold into broadcast
    joins, and splits skewed join partitions (hot customers, sellers, products).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints here, never to a
    machine-local folder. The setting is read from the session; a caller that
    runs without one (a unit test, say) must set it first.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return directory


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared scratch folder."""
    return f"{shared_scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
