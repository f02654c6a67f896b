"""Reading CSV files as users keep them: one file, several, a folder or a glob for each source.

Every file is read by its own header, so files of one source may have their columns in any order or lack some.
Its encoding, separator and line ends are told from its first line as well, so files of several programs can be mixed.
Cells stay text here. :func:`tillroll.operators.cleaning.clean_untyped_table` types them once they are
trimmed and null tokens are gone, since padding would otherwise hide a number.

Records that don't fit their header are never cut: a short one gets nulls for the fields it lacks, and an
overlong one is set apart with its file and raw text.
"""

from __future__ import annotations

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import quoted, trim_headers

EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
# Columns beside the source's own: the file of a record, and the raw text of one with too many fields.
FILE, OVERLONG = "_file", "_overlong"
_RAW = "_raw"


# How a file starts that isn't plain UTF-8.
BYTE_ORDER_MARKS = {codecs.BOM_UTF8: "UTF-8", codecs.BOM_UTF16_LE: "UTF-16LE", codecs.BOM_UTF16_BE: "UTF-16BE"}
SEPARATORS = ",;\t|"
# Bytes of a file that a task may hold as a whole.
SMALL_FILE = 8 << 20


@dataclass(frozen=True, order=True)
class FileFormat:
    """The header of a CSV file and how the file is written."""

    header: str
    separator: str = ","
    encoding: str = "UTF-8"
    line_end: str = "\n"
    spans_lines: bool = True  # whether a record may go on after a line end


def file_format(start: bytes) -> FileFormat:
    """The format of a file that starts with these bytes, up to its first line feed.

    The separator is the one that the header holds most often outside quotes. A file without a byte order mark is UTF-8.
    """
    mark, encoding = next(((m, e) for m, e in BYTE_ORDER_MARKS.items() if start.startswith(m)), (b"", "UTF-8"))
    header, carriage_return, rest = start[len(mark) :].decode(encoding, errors="ignore").partition("\r")
    line_end = "\n" if not carriage_return else "\r" if rest else "\r\n"
    bare = re.sub('"[^"]*"', "", header)
    return FileFormat(header, max(SEPARATORS, key=bare.count), encoding, line_end)


def _odd_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def file_formats(spark: SparkSession, paths: Sequence[str]) -> dict[str, FileFormat]:
    """The format of each file that has a first line.

    A line with an odd number of quotes opens or closes a cell that goes on in another line. In a UTF-8 file without any,
    each line is a record. Small files are looked at as a whole, which takes far less time than line by line.
    """
    text = F.col("content").cast("string")
    odd = F.when(text.contains('"'), F.exists(F.split(text, "\n"), _odd_quotes)).otherwise(F.lit(False))
    small = spark.read.format("binaryFile").load(list(paths)).where((F.col("length") <= SMALL_FILE) & F.lower("path").endswith(".csv"))
    found = small.select("_metadata.file_path", F.substring_index(text, "\n", 1).cast("binary").alias("start"), odd.alias("odd")).collect()
    # Files that are compressed or large; Spark leaves out the others before it opens any.
    lines = spark.read.text(list(paths), lineSep="\n")
    lines = lines.where((F.col("_metadata.file_size") > SMALL_FILE) | ~F.lower("_metadata.file_path").endswith(".csv"))
    lines = lines.select("value", "_metadata.file_path", "_metadata.file_block_start").withColumn("at", F.monotonically_increasing_id())
    start = F.when(F.col("file_block_start") == 0, F.struct("at", F.col("value").cast("binary").alias("start")))
    found += lines.groupBy("file_path").agg(F.min(start)["start"].alias("start"), F.max(_odd_quotes(F.col("value"))).alias("odd")).collect()
    formats = {unquote(r["file_path"]): (file_format(bytes(r["start"])), r["odd"]) for r in found if r["start"] is not None}
    return {f: replace(how, spans_lines=odd or how.encoding != "UTF-8" or how.line_end == "\r") for f, (how, odd) in formats.items()}


def csv_records(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False, name: str | None = None) -> DataFrame:
    """All records of CSV files as text columns, with FILE and, for overlong records alone, OVERLONG.

    ``multi_line`` allows line breaks inside quoted cells; Spark then reads each file that has any in one task, and
    still splits the others. ``name`` is what errors call the source. A missing or empty source and files other than CSV are errors.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    name = name or ", ".join(paths)
    try:
        formats = file_formats(spark, paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"source {name} doesn't exist: {paths}") from error
    others = sorted(f for f in formats if not f.lower().endswith(EXTENSIONS))
    if others:
        raise ValueError(f"source {name} has files that are not CSV: {others[:5]}")
    if not formats:
        raise ValueError(f"source {name} has no file with a header: {paths}")
    files = defaultdict(list)
    for file, how in formats.items():
        files[how].append(file)
    # Files of one format are read as they were named, so that a folder of very many is listed once and not file by file.
    parts = [_same_format(spark, files[how] if len(files) > 1 else paths, how, multi_line) for how in sorted(files)]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part, allowMissingColumns=True)
    return table


def _same_format(spark: SparkSession, files: list[str], how: FileFormat, multi_line: bool) -> DataFrame:
    names = next(csv.reader([how.header], delimiter=how.separator))
    fields = [f"c{i}" for i in range(len(names))]
    read = spark.read.schema(", ".join(f"{c} string" for c in [*fields, _RAW]))
    options = {"header": True, "quote": '"', "escape": '"', "sep": how.separator, "encoding": how.encoding, "columnNameOfCorruptRecord": _RAW}
    if how.encoding != "UTF-8" or multi_line and how.spans_lines:  # Spark splits files only at single bytes
        options |= {"multiLine": True, "lineSep": how.line_end}  # a given line end leaves those inside cells alone
    elif multi_line:
        options |= {"lineSep": how.line_end}
    rows = read.csv(files, **options)
    # Spark keeps the raw text of every record with another number of fields. Quoted fields, which may hold separators,
    # are taken out before fields are counted.
    separator = f"[{how.separator}]"
    unquoted = F.regexp_replace(_RAW, f'(^|{separator})(?:"[^"]*+")++', "$1")
    overlong = F.when(F.size(F.split(unquoted, separator, -1)) > len(names), F.col(_RAW))
    marked = rows.select(*fields, F.col("_metadata.file_path").alias(FILE), overlong.alias(OVERLONG))
    return trim_headers(marked.toDF(*names, FILE, OVERLONG))


def loaded(records: DataFrame) -> DataFrame:
    """The records that fit their header, without the columns FILE and OVERLONG."""
    return records.where(F.col(OVERLONG).isNull()).drop(FILE, OVERLONG)


def set_apart(records: DataFrame) -> DataFrame:
    """(file, record, cells): the raw text of each overlong record, and its cells as far as the header goes."""
    cells = F.array(*(quoted(c) for c in records.columns if c not in (FILE, OVERLONG)))
    broken = records.where(F.col(OVERLONG).isNotNull())
    return broken.select(F.col(FILE).alias("file"), F.col(OVERLONG).alias("record"), cells.alias("cells"))


def read_csv_files(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False, name: str | None = None) -> DataFrame:
    """All rows of CSV files, every column as text; an overlong record fails the job while it runs.

    Use :func:`csv_records` to set overlong records apart instead.
    """
    records = csv_records(spark, paths, multi_line, name)
    problem = F.concat(F.lit("a record has more fields than the header of "), FILE, F.lit(": "), OVERLONG)
    return records.where(F.when(F.col(OVERLONG).isNotNull(), F.raise_error(problem)).otherwise(F.lit(True))).drop(FILE, OVERLONG)
