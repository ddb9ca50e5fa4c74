"""Headed CSV input and output with pandas-compatible conventions.

Reading: doubled quotes escape a quote, quoted fields may span lines, an
unnamed first header names the row index, and the usual missing-value
tokens become null.  Every field is read as text and then cast to the
declared schema, so nothing depends on type inference.

Writing: no trimming of leading or trailing spaces, quotes doubled, booleans
as ``True`` / ``False``.  ``multiLine`` makes a file unsplittable, so it is
a parameter: turn it off for exports known to hold no line breaks, and read
large files that hold some with :func:`scan_csv_splits`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.coerce import NULL_TOKENS, null_if_token, parse_bool
from encore.sources.tables import write_counted

# Writer options that keep text exactly as it is: no trimming, quotes doubled.
CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

#: Rows of an export that one task reads back, at most, from one file.
ROWS_PER_FILE = 250_000

# Reader options for the same conventions.
CSV_READ_OPTIONS = {
    "escape": '"', "quote": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    index_col: str = "row_id",
    null_tokens: Iterable[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV data set.

    Columns come from the header; an empty first header is named
    ``index_col``.  Cells equal to a null token become null.  With
    ``schema`` the columns are selected and cast to it (unreadable numbers
    become null, booleans accept only ``True`` / ``False``).
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path, header=True, multiLine=multiline, inferSchema=False)
    return _with_types(raw, schema, index_col, null_tokens)


def scan_csv_splits(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    index_col: str = "row_id",
    null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """The rows of :func:`scan_csv`, with each large file read by many tasks
    although its fields may hold line breaks.

    A line with an odd number of quotes opens or closes a field that spans
    lines, so the number of such lines before a line tells whether it starts a
    record.  They are counted per file split first; then each split is numbered
    by itself, and only lines of records that span some are brought together.

    Quotes must stand around whole fields or be doubled inside them, and each
    file needs a header of one line.  Line breaks in fields are read as ``\\n``.
    """
    split = ["file", "start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.regexp_replace("value", r"\r$", "").alias("text"))
    odd = F.char_length(F.regexp_replace("text", '[^"]', "")) % 2
    lines = lines.withColumn("odd", odd)

    earlier_splits = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy(*split).agg(F.sum("odd").alias("odd_lines"))
              .select(*split, F.coalesce(F.sum("odd_lines").over(earlier_splits), F.lit(0)).alias("before")))
    in_split = Window.partitionBy(*split).orderBy("line")
    numbered = (lines.withColumns({"place": F.row_number().over(in_split), "seen": F.sum("odd").over(in_split) - F.col("odd")})
                .where("start > 0 OR place > 1").join(before, split)
                .withColumn("seen", F.col("seen") + F.col("before")))
    whole = (F.col("seen") % 2 == 0) & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("start", "place", "text")))
    spanning = (numbered.where(~whole).groupBy("file", F.floor(F.col("seen") / 2).alias("record"))
                .agg(F.array_join(F.transform(pieces, lambda piece: piece["text"]), "\n").alias("text")))
    records = numbered.where(whole & (F.col("text") != "")).select("text").unionByName(spanning.select("text"))

    names = spark.read.options(**CSV_READ_OPTIONS).csv(path, header=True, multiLine=True, inferSchema=False).columns
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    raw = records.select(F.from_csv("text", fields, CSV_READ_OPTIONS).alias("fields")).select("fields.*").toDF(*names)
    return _with_types(raw, schema, index_col, null_tokens)


def _with_types(raw: DataFrame, schema: T.StructType | None, index_col: str, null_tokens: Iterable[str]) -> DataFrame:
    """Name the index column, blank out null tokens and cast to ``schema``."""
    if raw.columns and raw.columns[0] == "_c0":
        raw = raw.withColumnRenamed("_c0", index_col)
    tokens = list(null_tokens)
    text = raw.select([null_if_token(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns])
    if schema is None:
        return text
    return text.select([_cast_text(f).alias(f.name) for f in schema.fields])


def _cast_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, T.BooleanType):
        return parse_bool(c)
    if isinstance(field.dataType, T.IntegralType):
        # Columns with gaps are often exported as 55.0.
        number = c.try_cast(T.DecimalType(38, 10))
        return F.coalesce(c.try_cast(field.dataType), F.when(number == F.floor(number), number.try_cast(field.dataType)))
    return c.try_cast(field.dataType)


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as ``True`` / ``False`` text, other columns unchanged."""
    return df.select([
        F.when(F.col(f"`{f.name}`"), F.lit("True")).when(~F.col(f"`{f.name}`"), F.lit("False"))
        .alias(f.name)
        if isinstance(f.dataType, T.BooleanType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def export_csv(df: DataFrame, path: str, *, rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> int:
    """Overwrite ``path`` with ``df`` as a headed CSV data set and return the
    number of rows written.

    A partition becomes one part file per ``rows_per_file`` rows, as fields may
    hold line breaks and a file of such fields is read by one task.  ``compression``
    names a codec such as ``gzip``, which CSV readers know by the file names.  Parent
    folders are created by the writer; ``path`` may be any Hadoop file system URI.
    """
    return write_counted(csv_ready(df), path, "csv", maxRecordsPerFile=str(rows_per_file), compression=compression, **CSV_WRITE_OPTIONS)


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with its column types."""
    return scan_csv(spark, path, schema, null_tokens=("",))
