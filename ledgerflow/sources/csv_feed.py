"""Reader for the bank's CSV drop files.

Each drop file has a header row and holds the nine feed columns in any order.
Every field is read as text, exactly as stored (an empty field is NULL); values
bind to columns by header name, never by position. A file whose header lacks any
of the nine columns fails the read; extra columns are dropped. ``file_name`` is the
drop file's own name, taken from the scan's file metadata.

The files don't hold line numbers, which decide the latest of a key's lines. A scan
may cut a large file into splits that different tasks read. So lines are numbered
within their split, and every split adds the lines of the splits before it.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.session import materialize
from ledgerflow.sources.tables import folder_contents

# Drop-file header of each feed column (the table's name is its lower case,
# except the amount column).
FEED_HEADERS = {
    "transactionid": "TransactionID",
    "customerid": "CustomerID",
    "customerdob": "CustomerDOB",
    "custgender": "CustGender",
    "custlocation": "CustLocation",
    "custaccountbalance": "CustAccountBalance",
    "transactiondate": "TransactionDate",
    "transactiontime": "TransactionTime",
    "transactionamount_inr": "TransactionAmount (INR)",
}
# A column with line numbers, which files for streams have besides.
LINE_NO_HEADER = "line_no"
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "enforceSchema": "true"}


class HeaderMismatch(ValueError):
    """A drop file's header lacks required feed columns."""


def check_header(header: list[str], file_path: str) -> None:
    """Fail unless ``header`` holds all nine feed columns."""
    missing = [h for h in FEED_HEADERS.values() if h not in header]
    if missing:
        raise HeaderMismatch(f"{file_path}: header lacks columns {missing}")


def feed_schema() -> StructType:
    """All-text schema of a stream's files, naming every header."""
    return StructType(
        [StructField(h, StringType()) for h in FEED_HEADERS.values()]
        + [StructField(LINE_NO_HEADER, StringType())]
    )


def normalize_feed(raw: DataFrame) -> DataFrame:
    """Header names to table names; file name from the scan metadata."""
    return raw.select(
        *[F.col(f"`{h}`").alias(c) for c, h in FEED_HEADERS.items()],
        F.col("_metadata.file_name").alias("file_name"),
        F.col(LINE_NO_HEADER).try_cast("bigint").alias("line_no"),
    )


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` as text, with its split and its place in the scan."""
    return spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"),
    )


def read_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The different first lines of the files under ``path``, each with its column names.

    Fails if a file's header lacks a feed column. Tasks read the headers, as asking for
    them file by file would take longer than the load when there are very many.
    """
    lines = stored_lines(spark, path)
    firsts = lines.where(F.col("_split") == 0).groupBy("file_name").agg(F.min_by("value", "_at").alias("header"))
    found = firsts.groupBy("header").agg(F.min("file_name").alias("file"), F.count("*").alias("files")).collect()
    headers = {r["header"]: next(csv.reader([r["header"].lstrip("\ufeff")]), []) for r in found}
    for r in found:
        check_header(headers[r["header"]], r["file"])
    # A scan leaves out files without a single byte, which lack a header too.
    if folder_contents(spark, path).getFileCount() > sum(r["files"] for r in found):
        read = {r["file_name"] for r in firsts.select("file_name").collect()}
        for name in sorted({unquote(f.rsplit("/", 1)[-1]) for f in lines.inputFiles()} - read):
            check_header([], name)
    return headers


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in every file, and ``_header``, the file's first line.

    ``lines`` are stored, with ``_file``, ``_split``, ``_at`` and, where a line may be a header, its text in ``_text``.
    """
    splits = lines.groupBy("_file", "_split").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"), F.min_by("_text", "_at").alias("_top"))
    # One row per split of a file.
    in_file = Window.partitionBy("_file").orderBy("_split")
    splits = splits.select("_file", "_split", "_first", (F.sum("_n").over(in_file) - F.col("_n")).alias("_before"), F.first("_top").over(in_file).alias("_header"))
    return lines.join(splits, ["_file", "_split"]).withColumn("line_no", F.col("_before") + F.col("_at") - F.col("_first") + 1)


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the drop files under ``path`` as the raw feed table.

    Every file's header is checked, and values bind to columns by the header of their own
    file. ``line_no`` is a line's place in its file: the header is line 1, and empty
    lines count but give no row. The parsed lines are stored in columns once, so jobs that
    read the feed several times parse no text again.
    """
    headers = read_headers(spark, path)
    if not headers:
        raise HeaderMismatch(f"no drop files under {path}")
    width = max(map(len, headers.values()))
    options = {k: v for k, v in CSV_OPTIONS.items() if k in ("mode", "escape")}
    fields = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), options)
    parsed = stored_lines(spark, path).withColumn("f", fields).select(
        "f.*", "file_name", "_file", "_split", "_at",
        (F.trim("value") == "").alias("_blank"), F.when(F.col("value").isin(list(headers)), F.col("value")).alias("_text"),
    )
    lines = number_lines(materialize(parsed, "drop-lines")).where((F.col("line_no") > 1) & ~F.col("_blank"))

    def bound(head: str) -> Column:
        return F.coalesce(*[F.when(F.col("_header") == text, F.col(f"c{names.index(head)}")) for text, names in headers.items()])

    return lines.select(*[bound(h).alias(c) for c, h in FEED_HEADERS.items()], "file_name", "line_no")
