"""Tables and reports that switch to their next version in one step.

Each version is written to a folder of its own. It counts only once a record of it is added to the log beside it,
and adding that record is one small file, written and committed by Spark like any other. Readers therefore see
the version before or the version after, never a part of one, and a job that stopped midway leaves nothing that
anyone reads. Earlier versions stay readable, and no folder is ever written twice or removed.

Records also say what a version was made from, so that a job that is started again can skip what is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RECORD = "name string, version bigint, folder string, fingerprint string, rows bigint"


def rows_fingerprint(df: DataFrame) -> str:
    """Row count and order-free checksum of a table, with its column names."""
    checksum = F.sum(F.pmod(F.xxhash64(*[df[f"`{c}`"] for c in df.columns]), F.lit(1 << 31)))
    count, total = df.agg(F.count(F.lit(1)), checksum).first()
    return f"{df.columns}:{count}:{total}"


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes when a file is added, removed or written again; no file is opened for it."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return rows_fingerprint(found.select("path", "length", "modificationTime"))


class Versions:
    """The versions of all tables under a root folder, which any file system that Spark can write may hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        try:
            log = spark.read.schema(RECORD).json(f"{self.root}/versions")
            # A record that can't be read is one that was never finished.
            self.records = log.where("name IS NOT NULL AND version IS NOT NULL AND folder IS NOT NULL").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.records = []

    def latest(self, name: str) -> Row | None:
        return max((r for r in self.records if r["name"] == name), key=lambda r: (r["version"], r["folder"]), default=None)

    def done(self, name: str, fingerprint: str) -> Row | None:
        """The latest version, if it was made from the same inputs."""
        latest = self.latest(name)
        return latest if latest is not None and latest["fingerprint"] == fingerprint else None

    def path(self, name: str, version: int | None = None) -> str:
        """Folder of the latest version, or of a given one."""
        known = [r for r in self.records if r["name"] == name and version in (None, r["version"])]
        if not known:
            raise ValueError(f"{name} has no version {'yet' if version is None else version} under {self.root}")
        return f"{self.root}/{max(known, key=lambda r: (r['version'], r['folder']))['folder']}"

    def publish(self, name: str, fingerprint: str, write: Callable[[str], int | None]) -> Row:
        """Write the next version with ``write(folder)``, which may return its number of rows, and switch to it."""
        latest = self.latest(name)
        version = latest["version"] + 1 if latest else 1
        folder = f"{name}/{version:06d}-{uuid.uuid4().hex[:12]}"
        rows = write(f"{self.root}/{folder}")
        record = Row(name=name, version=version, folder=folder, fingerprint=fingerprint, rows=rows)
        self.spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").json(f"{self.root}/versions")
        self.records.append(record)
        return record

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A version of a table that was published as Parquet."""
        return self.spark.read.parquet(self.path(name, version))

    def publish_table(self, name: str, fingerprint: str, table: DataFrame) -> DataFrame:
        """Publish a table as Parquet, unless its latest version was made from the same inputs, and read it back."""
        if self.done(name, fingerprint) is None:
            self.publish(name, fingerprint, lambda folder: table.write.parquet(folder))
        return self.table(name)
