"""Where jobs keep their intermediate and output files.

Everything a job writes on its own account (checkpoints, stream state, report folders of the
registered queries) goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
never under a machine-local temporary folder, so that any executor can read it back after a loss.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or one in the warehouse where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under the session's shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, purpose: str, *arguments: str) -> str:
    """A folder determined by the job and its arguments, so a restarted run finds its own files."""
    digest = hashlib.sha256("\x1f".join(arguments).encode()).hexdigest()[:20]
    return f"{shared_root(spark)}/tillroll/{purpose}/{digest}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to a new table in the shared folder and read it from there.

    This cuts the lineage like a checkpoint, but works the result out only once and keeps it
    compressed, column by column.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, for jobs that run Python on executors.

    The package is zipped once per Spark context and added with addPyFile; Spark itself then serves
    the file from its driver to every executor, also to those that join later.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tillroll_shipped", False):
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="tillroll-")) / "tillroll.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, str(path.relative_to(package.parent)))
    sc.addPyFile(str(target))
    sc._tillroll_shipped = True
