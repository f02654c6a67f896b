"""Reports from CSV files as users keep them, against results worked out by hand."""

from __future__ import annotations

import csv
import gzip
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Row

from tillroll.operators.cleaning import clean_untyped_table
from tillroll.plans import csv_jobs
from tillroll.plans.reports import Roles
from tillroll.sources import files as csv_files
from tillroll.sources.files import csv_records, loaded, read_csv_files, set_apart
from tillroll.sources.versions import Versions

# Made-up tables: padding, a null token, a blank row, a repeated row, missing keys and dates.
SALES = """ order_id ,sku,qty,price,sold_on
A1,K1,2,10.00,2025-01-10
A1, K1 ,2,10.0,2025-01-10
,,,,
A2,K1,1,30.00,2026-01-03
A3,K2,4,40.00,2026-01-20
A4,K3,1,5.50,2026-02-01
A5,K9,3,7.00,2026-02-02
A6,,1,9.00,2026-02-03
A7,K4,2,NA,2026-02-04
A8,K2,1,2.00,
"""
ITEMS = """sku,category,seller
K1,Tools,Kim
K2,Books,Kim
K3,Tools,Lee
K4,Toys,Max
,Misc,Lee
"""
ROLES = Roles(category="category", seller="seller", price="price", quantity="qty", total=None, date="sold_on")

MONTHLY = """Books,1,40.0,1,40.0
Tools,1,40.0,2,30.0
Toys,2,0.0,0,
Tools,2,5.5,1,5.5
Misc,2,9.0,1,9.0"""
PIVOT = """Kim,42.0,0.0,40.0,0.0,82.0
Lee,0.0,9.0,5.5,0.0,14.5
Max,0.0,0.0,0.0,0.0,0.0
All,42.0,9.0,45.5,0.0,96.5"""
DETAIL = """Max,Toys,0.0,0,
Lee,Misc,9.0,1,9.0
Lee,Tools,5.5,1,5.5
Kim,Books,42.0,2,40.0
Kim,Tools,40.0,2,30.0"""


def written(folder: Path) -> str:
    """The rows of a report in the order of its part files, without their headers."""
    parts = [list(csv.reader(p.open(encoding="utf-8"))) for p in sorted(folder.glob("part-*.csv"))]
    return "\n".join(",".join(row) for part in parts for row in part[1:])


def day_first(text: str) -> str:
    lines = [line.split(",") for line in text.splitlines()]
    return "\n".join(",".join([*cells[:-1], "/".join(reversed(cells[-1].split("-")))]) for cells in lines)


def test_types_come_from_all_values_once_cleaned(spark):
    rows = [(" 1 ", "1.5", "true", "2026-02-28", "7", None), ("NA", "2", "FALSE", "", "x", "NA"), ("99", "3", "null", "2026-01-01", "8", "")]
    table = spark.createDataFrame(rows, "whole string, `dec.imal` string, flag string, day string, text string, none string")
    assert dict(clean_untyped_table(table).dtypes) == {
        "whole": "bigint", "dec.imal": "double", "flag": "boolean", "day": "date", "text": "string", "none": "double",
    }
    huge = spark.createDataFrame([("9" * 30,), ("1",)], "n string")
    assert clean_untyped_table(huge).dtypes == [("n", "double")]
    assert clean_untyped_table(huge.where("false")).count() == 0


def test_workbooks_are_not_read_as_csv(spark):
    with pytest.raises(ValueError):
        read_csv_files(spark, "/nowhere/Sales.XLSX")


def files(contents: dict[str, str]) -> str:
    folder = Path(tempfile.mkdtemp(prefix="csv-files-"))
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_files_are_read_by_their_own_headers(spark):
    folder = files({
        "a b.csv": "id,name,n\n1,x,2\n",
        "b.CSV": "\ufeffn, name ,id\r\n3,\"y, \"\"z\"\"\",4\r\n",
        "c.csv": "name\nonly\n",
    })
    rows = loaded(csv_records(spark, folder, multi_line=True))
    assert sorted(map(repr, rows.select("id", "name", "n").collect())) == sorted(map(repr, [
        Row(id="1", name="x", n="2"), Row(id="4", name='y, "z"', n="3"), Row(id=None, name="only", n=None),
    ]))


# Made-up records: short, overlong, with quotes inside a cell, and quoted cells that hold what separates others.
BROKEN = '''a,b,c
1,2,3
4
5,6,7,8
"p,q","r
s,t","u ""v"""
TV 32",x,y
"k,l",m,n,"o,o"
9,10,11
'''


def test_broken_records_are_filled_or_set_apart_and_spare_the_others(spark):
    records = csv_records(spark, files({"x.csv": BROKEN}), multi_line=True)
    assert sorted(loaded(records).collect(), key=repr) == sorted([
        Row(a="1", b="2", c="3"), Row(a="4", b=None, c=None), Row(a="p,q", b="r\ns,t", c='u "v"'),
        Row(a='TV 32"', b="x", c="y"), Row(a="9", b="10", c="11"),
    ], key=repr)
    apart = set_apart(records).collect()
    assert sorted(r.record.strip() for r in apart) == ['"k,l",m,n,"o,o"', "5,6,7,8"]
    assert all(r.file.endswith("x.csv") for r in apart)
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv_files(spark, files({"x.csv": BROKEN}), multi_line=True).collect()


def test_ingest_keeps_broken_records_and_repeats_nothing(spark):
    header = "order_id,product_id,quantity,price,sale_date,line_total\n"
    folder = files({"1.csv": header + "O1,P1,1,2.50,2025-01-02,\nO1, P1 ,1,2.5,2025-01-02,NA\nO2,P2,1,3\n,,,,,\nO3,P3,1,1,2025-01-01,1,x\n"})
    root = tempfile.mkdtemp(prefix="ingest-")
    once = sorted(map(repr, csv_jobs.ingest_sales_files(spark, folder, root).collect()))
    assert len(once) == 2
    assert [r.record for r in Versions(spark, root).table("broken_records").collect()] == ["O3,P3,1,1,2025-01-01,1,x"]
    assert sorted(map(repr, csv_jobs.ingest_sales_files(spark, folder, root).collect())) == once
    assert Versions(spark, root).latest("sales")["version"] == 1


@pytest.mark.parametrize("names", [["a.json"], ["a.csv", "b.txt"], []])
def test_sources_that_are_not_csv_are_refused_by_name(spark, names):
    with pytest.raises(ValueError, match="source orders"):
        read_csv_files(spark, files(dict.fromkeys(names, "a,b\n1,2\n")), name="orders")
    with pytest.raises(ValueError, match="source orders"):
        read_csv_files(spark, "/nowhere/at/all.csv", name="orders")


@pytest.mark.parametrize("encoding,separator,line_end", [
    ("utf-8", ",", "\n"), ("utf-8-sig", ";", "\r\n"), ("utf-16", "\t", "\r\n"), ("utf-8", "|", "\r\n"),
])
def test_files_of_any_spreadsheet_program_keep_their_texts(spark, encoding, separator, line_end):
    folder = Path(tempfile.mkdtemp(prefix="spreadsheets-"))
    # Made-up cells that look like other formats' separators, quotes and line ends.
    rows = [("K1", 'a;b,c\td|"e"'), ("K2", "one\r\ntwo\nthree"), ("K3", "Ünïcode 猫 \U0001f408")]
    with open(folder / "x.csv", "w", encoding=encoding, newline="") as out:
        writer = csv.writer(out, delimiter=separator, lineterminator=line_end)
        writer.writerows([("sku", "name"), *rows])
    (folder / "y.csv").write_text("name,sku\nplain,K4\n", encoding="utf-8")
    records = csv_records(spark, str(folder), multi_line=True)
    assert sorted(map(tuple, loaded(records).select("sku", "name").collect())) == [*rows, ("K4", "plain")]
    assert set_apart(records).collect() == []


def test_a_large_file_is_split_unless_cells_hold_line_breaks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = [f'{i},"a ""b"", {i}"' for i in range(2000)]
        plain = csv_records(spark, files({"x.csv": "\r\n".join(["id,name", *lines])}), multi_line=True)
        assert plain.rdd.getNumPartitions() > 4
        assert {(r.id, r.name) for r in loaded(plain).collect()} == {(str(i), f'a "b", {i}') for i in range(2000)}
        broken = csv_records(spark, files({"x.csv": "\n".join(["id,name", *lines, '2000,"one\ntwo"'])}), multi_line=True)
        assert broken.count() == 2001 and loaded(broken).where("id = 2000").first().name == "one\ntwo"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_small_files_have_the_formats_that_their_lines_tell(spark, monkeypatch):
    # Made-up files: plain, with a line break in a cell, with quotes in pairs, compressed, in UTF-16, and empty.
    folder = Path(tempfile.mkdtemp())
    texts = {"plain 1.csv": "a,b\n1,2\n", "broken.csv": 'a,b\n"1\n2",3\n', "pairs.csv": 'a;b\r\n"1";"2"\r\n', "empty.csv": ""}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b'a\tb\n"1\n2"\t3\n'))
    (folder / "wide.csv").write_bytes("a|b\r\n1|2\r\n".encode("utf-16"))
    found = {Path(f).name: how for f, how in csv_files.file_formats(spark, [str(folder)]).items()}
    assert {name: (how.header, how.separator, how.spans_lines) for name, how in found.items()} == {
        "plain 1.csv": ("a,b", ",", False), "broken.csv": ("a,b", ",", True), "pairs.csv": ("a;b", ";", False),
        "packed.csv.gz": ("a\tb", "\t", True), "wide.csv": ("a|b", "|", True),
    }
    monkeypatch.setattr(csv_files, "SMALL_FILE", 0)
    assert {Path(f).name: how for f, how in csv_files.file_formats(spark, [str(folder)]).items()} == found
