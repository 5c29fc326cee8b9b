"""Read and write CSV extracts: UTF-8, a header row, double-quote quoting, no backslash escaping."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Candidate (Spark type, field kind) pairs for schema inference, narrowest first.
INFERRED_TYPES = (
    ("bigint", "integer"),
    ("decimal(38,0)", "integer"),
    ("double", "integer"),
    ("double", "float"),
    ("string", "text"),
)

# Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def _create_reader(
    spark: SparkSession, multi_line: bool, line_sep: str | None
) -> DataFrameReader:
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    return reader.option("lineSep", line_sep) if line_sep else reader


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory using ``schema``, or as all strings if it is omitted.

    Only empty fields are read as null. A header or record that does not match the schema fails the
    job that reads it. Line breaks within string values are normalized to LF.

    Files are split across tasks and may mix LF and CRLF line endings. Files with quoted line
    breaks, detected in a first pass, are the exception: they are not splittable, and their records
    must end with the header's line ending or with ``line_sep``. Mixed line endings that would
    corrupt a value raise an error.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file")
    )
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    multiline_files = (
        lines.filter(F.col("value").contains('"') & has_unbalanced_quotes)
        .select("file")
        .distinct()
    )
    multiline_paths = {_escape_glob(uri) for (uri,) in multiline_files.collect()}
    if not multiline_paths:
        return _create_reader(spark, False, None).csv(path, schema=schema)

    if not line_sep:
        _validate_line_endings(spark, sorted(multiline_paths), schema)
    df = _normalize_line_breaks(
        _create_reader(spark, True, line_sep).csv(sorted(multiline_paths), schema),
        r"\r\n?",
    )
    splittable_paths = sorted(
        set(map(_escape_glob, lines.inputFiles())) - multiline_paths
    )
    if splittable_paths:
        df = df.union(
            _create_reader(spark, False, None).csv(splittable_paths, df.schema)
        )
    return df


def read_csv_inferred(
    spark: SparkSession, path: str, timestamp_cols: Collection[str] = ()
) -> DataFrame:
    """Read CSV with the given timestamp columns, inferring the other types from a full scan.

    Each column's metadata records its ``kind``: timestamp, integer, float or text. Spark's built-in
    schema inference is not used because it parses IDs such as ``12d`` or ``NaN`` as numbers.
    """
    df = read_csv(spark, path)
    type_indices = df.agg(
        *[F.max(_narrowest_type_index(_quoted_col(name))) for name in df.columns]
    ).first()
    typed_cols = []
    for name, index in zip(df.columns, type_indices):
        if name in timestamp_cols:
            data_type, kind = "timestamp_ntz", "timestamp"
        else:
            data_type, kind = INFERRED_TYPES[-1 if index is None else index]
        typed_cols.append(
            _quoted_col(name).cast(data_type).alias(name, metadata={"kind": kind})
        )
    return df.select(*typed_cols)


def write_csv(
    df: DataFrame, path: str, line_sep: str = "\n", gzip: bool = False
) -> None:
    """Write ``df`` to a new directory of CSV files in the format that ``read_csv`` expects."""
    if line_sep != "\n":
        # The writer replaces each embedded LF with the line separator, which would duplicate a CR.
        df = _normalize_line_breaks(df, line_sep)
    df.write.options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep=line_sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **(GZIP_OPTIONS if gzip else {}),
    ).csv(path)


def _escape_glob(uri: str) -> str:
    """Convert a file URI to an escaped glob pattern that matches only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri).replace(":///", ":/", 1))


def _validate_line_endings(
    spark: SparkSession, paths: list[str], schema: str | None
) -> None:
    """Raise if a CRLF record after an LF header leaves an unquoted CR in its last field."""

    def count_trailing_cr(trim_unquoted: bool) -> int:
        df = _create_reader(spark, True, None).csv(
            paths, schema, ignoreTrailingWhiteSpace=trim_unquoted
        )
        last_col, data_type = df.dtypes[-1]
        return (
            df.filter(_quoted_col(last_col).endswith("\r")).count()
            if data_type == "string"
            else 0
        )

    if (
        n_trailing_cr := count_trailing_cr(False)
    ) and n_trailing_cr > count_trailing_cr(True):
        raise ValueError(
            f"records end in both LF and CRLF beside quoted line breaks: {paths}"
        )


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, since header names may contain dots."""
    return F.col("`{}`".format(name.replace("`", "``")))


def _normalize_line_breaks(df: DataFrame, pattern: str) -> DataFrame:
    """Replace line breaks matching ``pattern`` with LF in all string columns."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {c: F.regexp_replace(_quoted_col(c), pattern, "\n") for c in string_cols}
    )


def _narrowest_type_index(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a field, or null if empty."""
    integer_type_index = (
        F.when(field.try_cast("bigint").isNotNull(), 0)
        .when(field.try_cast("decimal(38,0)").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(field.rlike(INTEGER_PATTERN), integer_type_index)
        .when(field.rlike(DECIMAL_PATTERN), 3)
        .when(field.isNotNull(), 4)
    )
