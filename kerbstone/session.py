"""Session settings and the shared work folder.

Intermediate tables (landing zones, staging, the star of a run, checkpoints)
live under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that every executor sees them and a lost executor loses nothing.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

DELETES_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (AQE, UTC, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Apply ``values`` to the jobs that run inside, then put back what was set before."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    ``spark.checkpoint.dir`` names it; a folder given to ``setCheckpointDir`` serves
    where that is unset. With neither, a local session, whose tasks all run on this
    machine, gets a temporary folder, and a cluster session fails.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root and context.getCheckpointDir() is None:
        if not re.match(r"local(\[[^-]*\])?$", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="kerbstone-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/kerbstone/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later steps reread the files instead of repeating the work,
    also after an executor is lost. What was shuffled for ``df`` is deleted once it is written.
    """
    return stored_at(df, work_dir(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """``stored`` in a folder of the caller's choice, who can ``discard`` it later."""
    conf = df.sparkSession.conf
    before = conf.get(DELETES_SHUFFLED, "false")
    conf.set(DELETES_SHUFFLED, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(DELETES_SHUFFLED, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made with ``stored_at`` and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
