"""Hand-kept CSV exports: read as text, then type with Spark expressions.

Every field is read as a string (no schema inference pass over the data)
and typed by column expressions, so malformed numbers become NULL instead
of failing the read or silently changing the column type.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import missing_to_null, parse_decimal
from ..schema import col

# RFC 4180 quoting: a quote inside a quoted field is doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "", "encoding": "UTF-8", "mode": "PERMISSIVE"}


LARGE_FILE = 128 << 20


def unbroken_files(spark: SparkSession, path: str, large: int = LARGE_FILE) -> tuple[list[str], list[str]]:
    """(files over ``large`` bytes without line breaks inside fields, all other files).

    Where every line of a file has an even number of quotes, no quoted field
    goes on in the next line. All tasks count quotes, each in its part of a
    file. Lines of white space alone also keep a file whole, since a reader
    of single lines would skip them.
    """
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    sizes = dict(map(tuple, spark.read.format("binaryFile").load(path).select(name, "length").toLocalIterator()))
    big = [file for file, size in sizes.items() if size > large]
    if not big:
        return [], list(sizes)
    line = F.col("value")
    broken = (F.regexp_count(line, F.lit('"')) % 2 == 1) | (F.trim(line) == "")
    found = spark.read.text(big).groupBy(name.alias("file")).agg(F.max(broken).alias("broken"))
    split = [r.file for r in found.where("NOT broken").toLocalIterator()]
    return split, [file for file in sizes if file not in set(split)]


def read_csv_text(spark: SparkSession, path: str, multiline: bool | None = None, large: int = LARGE_FILE) -> DataFrame:
    """Read a CSV with a header line; every column is text, names from the header.

    A file that may have line breaks inside quoted fields (``multiline``) is
    read by one task, any other is split over many. By default files over
    ``large`` bytes are looked through first to tell them apart.
    """
    read = lambda lines, paths: spark.read.options(**dict(CSV_OPTIONS, multiLine=str(lines).lower())).csv(paths)
    if multiline is not None:
        return read(multiline, path)
    split, whole = unbroken_files(spark, path, large)
    if not split:
        return read(True, path)
    names = read(False, split[0]).columns
    return reduce(DataFrame.unionAll, [read(lines, files).toDF(*names) for lines, files in ((False, split), (True, whole)) if files])


def type_measurements(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """Numbers to double (NULL when missing or malformed); missing texts to NULL."""
    return df.select(*[
        parse_decimal(col(c)).alias(c) if c in numeric
        else missing_to_null(col(c)).alias(c) if c in text
        else col(c)
        for c in df.columns
    ])


def scan_csv(spark: SparkSession, path: str, numeric: Sequence[str], text: Sequence[str] = (),
             multiline: bool | None = None) -> DataFrame:
    """Read a CSV export and type it: ``numeric`` columns to double, ``text`` kept exactly."""
    return type_measurements(read_csv_text(spark, path, multiline), numeric, text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, replacing the folder; spaces are kept as typed."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
