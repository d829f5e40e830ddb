"""A Parquet layout that lets small batches look up keys without a full table scan.

Rows are sorted by a 64-bit hash of their key and written in small Parquet pages. As the table
grows, each page covers a narrower hash range, so a lookup reads about one page per key in each of
the table's folders, regardless of row count.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, xxhash64

from roadledger.runtime.filesystem import Folder
from roadledger.runtime.scratch import create_scratch_folder

KEY_HASH = "key_hash"

# Maximum number of filter values collected to the driver. Larger batches join against a full scan.
MAX_FILTER_VALUES = 32_768

# Reading a page also reads the file footer and the row group's page index. That metadata grows with
# the table and would dominate the cost if pages and row groups were any smaller.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.block.row.count.limit": 32_768,
    "parquet.enable.dictionary": False,
}
_PAGE_BYTES = 4096

_COLUMN_STATS_OPTION = "parquet.column.statistics.enabled"
_SIZE_STATS_OPTION = "parquet.size.statistics.enabled"

# IN lists longer than this threshold are pushed down to Parquet only as a min/max range.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LIST_SIZE = 128


def with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(KEY_HASH, xxhash64(key))


def prune_by_key_hash(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prune the table by `KEY_HASH`, returning a superset of the rows matching the batch's keys."""
    return prune_by_values(table_df, with_key_hash(batch_df, key), KEY_HASH)


def prune_by_values(table_df: DataFrame, batch_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows that match the batch on the table's integer sort column.

    All rows are returned if the batch has too many distinct values for page skipping to help.
    """
    values = _collect_filter_values(batch_df, column, _get_size_bytes(table_df))
    return (
        table_df
        if values is None
        else table_df.where(_build_in_filter(table_df.sparkSession, column, values))
    )


def sorted_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that range-partitions and sorts by `column`. Hot values span several files.

    Only that column's min/max statistics enable page skipping, so all other statistics are disabled
    to shrink the page index, which every lookup reads.
    """
    sorted_df = df.repartitionByRange(
        column, xxhash64(*df.columns)
    ).sortWithinPartitions(column)
    stats_options = {
        _SIZE_STATS_OPTION: False,
        _COLUMN_STATS_OPTION: False,
        f"{_COLUMN_STATS_OPTION}#{column}": True,
    }
    return sorted_df.write.options(**_SMALL_PAGE_OPTIONS, **stats_options)


class KeyedLookupTable:
    """A static lookup table, sorted by key hash once in scratch storage and reused across batches.

    Args:
        lazy: Defer the copy until a batch is small enough to benefit, and read the source directly
            until then. Use this for a plain scan, which is as cheap to reread as the copy.
    """

    def __init__(self, df: DataFrame, key: str, lazy: bool = False) -> None:
        self._rows, self._key = df, key
        self._folder = f"{create_scratch_folder(df.sparkSession, 'keyed')}/data"
        self._copy = None if lazy else self._write()
        self._bytes = _get_size_bytes(df if lazy else self._copy)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key appears in the batch."""
        hashes = _collect_filter_values(
            with_key_hash(batch_df, self._key), KEY_HASH, self._bytes
        )
        if hashes is None:
            return self._rows if self._copy is None else self._copy.drop(KEY_HASH)
        if self._copy is None:
            self._copy = self._write()
        return self._copy.where(
            _build_in_filter(batch_df.sparkSession, KEY_HASH, hashes)
        ).drop(KEY_HASH)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key appears in the batch."""
        return self.near(batch_df).join(
            batch_df.select(self._key).distinct(), self._key, "left_semi"
        )

    def _write(self) -> DataFrame:
        hashed_df = with_key_hash(self._rows, self._key)
        sorted_writer(hashed_df, KEY_HASH).parquet(self._folder)
        return hashed_df.sparkSession.read.schema(hashed_df.schema).parquet(
            self._folder
        )


def _collect_filter_values(
    batch_df: DataFrame, column: str, table_bytes: int
) -> list[int] | None:
    """Collect distinct values, or return None if they exceed the cap or estimated page count."""
    limit = min(MAX_FILTER_VALUES, table_bytes // _PAGE_BYTES)
    if not limit:
        return None
    values = (
        batch_df.select(column)
        .dropna()
        .distinct()
        .limit(limit + 1)
        .toArrow()[0]
        .to_pylist()
    )
    return values if len(values) <= limit else None


def _get_size_bytes(df: DataFrame) -> int:
    folders = {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
    return sum(Folder(df.sparkSession, folder).size() for folder in folders)


def _build_in_filter(spark: SparkSession, column: str, values: list[int]) -> Column:
    """Build IN lists short enough for Parquet pushdown. Range checks limit each row to one list."""
    if spark.conf.get(_IN_FILTER_THRESHOLD_SETTING, None) is None:
        spark.conf.set(_IN_FILTER_THRESHOLD_SETTING, _MAX_IN_LIST_SIZE)
    values = sorted(values)
    chunks = (
        values[start : start + _MAX_IN_LIST_SIZE]
        for start in range(0, len(values), _MAX_IN_LIST_SIZE)
    )
    predicates = (
        f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]} "
        f"AND {column} IN ({', '.join(map(str, chunk))})"
        for chunk in chunks
    )
    return expr(" OR ".join(predicates) or "false")
