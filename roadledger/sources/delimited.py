"""Read and write feeds as UTF-8 CSV files with headers and RFC 4180 quoting.

By default, Spark trims whitespace, treats a backslash as an escape and splits rows at line feeds.
The options here preserve strings exactly, except that empty strings and nulls are not distinguished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from roadledger.operators.frames import create_empty_df, union_all
from roadledger.runtime.scratch import materialize
from roadledger.schema import DEFAULT_MARKER, TEXT, Feed

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_delimited(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the DataFrame to a new folder as CSV with LF line endings."""
    writer = df.write.options(**_CSV_OPTIONS, lineSep="\n", quoteAll=True)
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_delimited(
    spark: SparkSession, feed: Feed, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a folder of feed files. A header that doesn't match the feed schema fails the job."""
    reader = spark.read.schema(feed.schema).options(**_CSV_OPTIONS)
    return reader.options(lineSep=line_sep, multiLine=True, enforceSchema=False).csv(
        path
    )


def read_delimited_by_name(
    spark: SparkSession, feed: Feed, path: str, line_sep: str = "\n", *ignored_cols: str
) -> DataFrame:
    """Read a folder of CSV files with `seq` and any subset of the feed's columns, in any order.

    A column missing from a file is treated as omitted and takes its default, or null. A header with
    a duplicate column, or an unknown column that isn't in `ignored_cols`, fails the job.

    Each file is parsed once and materialized in scratch storage. The result reads that copy, which,
    unlike the CSV files, is splittable and supports column pruning.
    """
    allowed_cols = {*feed.schema.names, *ignored_cols}
    cell_cols = [f"cell_{index}" for index in range(len(allowed_cols) + 1)]
    records_df = materialize(_read_numbered_records(spark, path, line_sep, cell_cols))
    headers_df = records_df.groupBy("file").agg(F.min("line"), min_by("header", "line"))
    by_header = headers_df.toDF("file", "line", "header").groupBy("header")

    dfs = [create_empty_df(spark, feed.schema)]
    defaults = {
        field.name: lit(DEFAULT_MARKER)
        for field in feed.fields
        if field.default is not None
    }
    # This collects only per-file metadata, and Spark has already listed the files on the driver.
    for header, files, header_lines in by_header.agg(
        collect_list("file"), collect_list("line")
    ).collect():
        names = [name for name in header or () if name]
        if "seq" not in names or len(allowed_cols.intersection(names)) < len(names):
            raise ValueError(
                f"{files[0]} must have seq and only columns of {feed.name}: {names}"
            )
        exprs = defaults | {name: col(cell_cols[header.index(name)]) for name in names}
        data_df = records_df.where(
            col("file").isin(files) & ~col("line").isin(header_lines)
        )
        fields = (field for field in feed.schema if field.name in exprs)
        dfs.append(
            data_df.select(
                *(exprs[f.name].cast(f.dataType).alias(f.name) for f in fields)
            )
        )
    return union_all(dfs)


def _read_numbered_records(
    spark: SparkSession, path: str, line_sep: str, cell_cols: list[str]
) -> DataFrame:
    """Read raw CSV records with their source `file` and a `line` ID that increases within it.

    A record containing `seq` is a candidate header, so its cells are also copied to `header`. That
    column is almost entirely null, which makes scanning for headers cheap.
    """
    raw_schema = StructType([StructField(name, TEXT) for name in cell_cols])
    reader = spark.read.schema(raw_schema).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    return reader.csv(path, header=False, lineSep=line_sep, multiLine=True).select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("line"),
        when(array_contains(array(cell_cols), "seq"), array(cell_cols)).alias("header"),
        *cell_cols,
    )
