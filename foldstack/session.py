"""Session helpers: a tuned builder and the shared working folder.

Jobs that must cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir`` -- a shared file system
visible to every executor -- never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "foldstack",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    On a cluster ``master`` stays ``None`` and the resource manager decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not guess a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/foldstack/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint root and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Parts of a table that models are fitted on, and rows of a part beyond which it gets more.
FIT_PARTS, FIT_ROWS = 4, 50_000


def stored_for_fits(df: DataFrame, rows_per_task: int = FIT_ROWS) -> DataFrame:
    """``df`` as a checkpoint in no more parts than its rows need.

    In every pass of a fit, each task sends statistics of all features, however few rows
    it has.  Joins and windows leave many small parts, which would multiply that.
    A few parts are kept from some thousand rows on, so that splits are sought side by side.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        n_rows = df.count()
        parts = 1 + max(min(FIT_PARTS - 1, n_rows // 1000), n_rows // rows_per_task)
        return df.repartition(parts).checkpoint(eager=True)
    finally:
        df.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used between the levels of iterative jobs (stacking, pseudo-label rounds)
    so a lost executor recomputes from the checkpoint, not from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    # Persist first so writing the checkpoint does not compute the plan twice.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
