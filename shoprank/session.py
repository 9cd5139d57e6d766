"""Session helpers: building a session and locating the shared checkpoint and output folders."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shoprank.outputDir"


def build_session(app_name: str = "shoprank", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    AQE is on so that joins against small aggregates become broadcast joins only after the
    runtime size of the aggregate is known, and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a private folder is made
    and registered. On a cluster an unset value is an error: a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoprank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their files and tables when the caller names no path.

    ``spark.shoprank.outputDir`` if set, else a ``shoprank-output`` folder beside the checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/shoprank-output"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, so later
    readers neither recompute it nor depend on executors that may since have been lost."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
