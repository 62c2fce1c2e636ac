"""Readers for raw delivered files: lines of integer keys and tab-separated counts.

Delivered key files are headerless text, one key per line, often gzip
compressed. ``read_key_lines`` turns a folder of them into the key-stream
shape (file_name, line_no, raw, arrived_at) that the sketch jobs parse, so a
line keeps its identity and a file delivered twice can be recognised.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.keys import parse_key


def read_key_lines(spark: SparkSession, path: str, glob: str | None = None, first: int | None = None) -> DataFrame:
    """(file_name, line_no, raw, arrived_at) for every line of the text files under ``path``.

    ``file_name`` is the file's path below ``path``, so files of one name in two
    folders stay apart; for a single file it is the base name. ``arrived_at`` is the modification time
    and ``line_no`` the 1-based line position. Text partitions follow file
    order and row ids grow along a partition, so the rank of the row id within
    a file is its line number; the window is per file, which bounds its size.
    A gzip file is read whole by one task. With ``first``, only that many files
    are read, in the order of their paths.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = path
    if first is not None:
        # Only the listing is read here; the rest of the delivery is never opened.
        listed = reader.format("binaryFile").load(path).select("path").orderBy("path").limit(first).collect()
        files = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]) for r in listed]
        reader = spark.read
    lines = (reader.text(files) if files else reader.text(path).limit(0)).select(
        F.col("value").alias("raw"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_row"),
    )
    per_file = Window.partitionBy("_path").orderBy("_row")
    # The reader names files by full address, of which ``path`` may be only the end.
    root = unquote(path.rstrip("/")).split("://", 1)[-1].split("/", 1)[-1].removeprefix("/") + "/"
    plain = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    at = F.instr(plain, root)
    name = F.when(at > 0, F.substring(plain, at + F.lit(len(root)), F.length(plain))).otherwise(F.element_at(F.split(plain, "/"), -1))
    return lines.select(
        name.alias("file_name"),
        F.row_number().over(per_file).cast("long").alias("line_no"),
        "raw",
        "arrived_at",
    )


def read_counts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """((key, exact), (raw, reason)): true frequencies from headerless tab-separated files, and the lines that hold none.

    What stands before a line's last tab must be a key as in the key files, and
    what follows it a whole number. Any other line is rejected as malformed;
    empty lines are skipped.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("raw"))
    key = F.regexp_extract("raw", r"(?s)\A(.*)\t[^\t]*\z", 1)
    read = lines.select("raw", parse_key(key).alias("key"), F.substring_index("raw", "\t", -1).try_cast("bigint").alias("exact"))
    complete = F.col("key").isNotNull() & F.col("exact").isNotNull()
    return read.where(complete).select("key", "exact"), read.where(~complete).select("raw", F.lit("malformed").alias("reason"))
