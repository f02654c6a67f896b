"""The report job: restart after an interruption, atomic report folders, workbook round trip."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from tillroll.sources.versions import Versions


def test_readers_see_whole_versions_only(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    rows = spark.range(5)
    assert Versions(spark, root).publish_table("t", "a", rows).count() == 5

    def stopped(folder: str) -> None:
        spark.range(3).write.parquet(folder)
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        Versions(spark, root).publish("t", "b", stopped)
    # Made up: a record whose writing was cut off.
    (Path(root) / "versions" / "part-cut.json").write_text('{"name": "t", "version": 9, "fol')
    found = Versions(spark, root)
    assert found.table("t").count() == 5 and found.done("t", "a") and not found.done("t", "b")
    assert found.publish_table("t", "b", spark.range(7)).count() == 7
    assert Versions(spark, root).publish_table("t", "b", spark.range(1)).count() == 7
    assert found.table("t", 1).count() == 5
    with pytest.raises(ValueError):
        found.path("other")
