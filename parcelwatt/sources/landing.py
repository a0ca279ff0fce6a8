"""Read delivered text files into a DataFrame with one row per line.

Every text parser takes this schema as input: ``file_name``, ``line_no`` (1-based), ``feed`` (the file's
format), ``delivered_at`` and ``line_text``. The data comes from either the ``landing_lines`` table or
the raw files in ``landing/<feed>/``.
"""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    try_validate_utf8,
)

from parcelwatt.defaults import ENCODING
from parcelwatt.functions.clock import EPOCH
from parcelwatt.operators.filters import (
    filter_by_large_key_list,
    select_existing_columns,
)
from parcelwatt.operators.joins import materialize_lookup, union_all
from parcelwatt.operators.ranking import POSITION, SHIFT, compute_row_number_shifts
from parcelwatt.sources.schemas import SCHEMAS
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import (
    exists,
    list_files,
    escape_glob_path,
    qualify_path,
)
from parcelwatt.storage.parquet import read_table, table_path

# These columns order versions of the same record; the greatest value is the latest.
PROVENANCE_COLUMNS = ("delivered_at", "file_name", "line_no")
# Each file in these feeds is one document and is read as a single row, regardless of line breaks.
DOCUMENT_FEEDS = ("PARCEL_PAGE",)
FILES_PER_LOAD = 1000

_FILE_KEY = ["delivered_at", "file_name"]


def read_lines(
    spark: SparkSession,
    data_dir: str,
    *feeds: str,
    numbered: bool = True,
    encoding: str = ENCODING,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read the lines of the given feeds from ``landing_lines``, falling back to raw files.

    ``files`` restricts the read to a subset of the names returned by ``list_delivered_files``.
    """
    if exists(spark, table_path(data_dir, "landing_lines")):
        lines_df = filter_by_feeds(read_table(spark, data_dir, "landing_lines"), *feeds)
        return (
            lines_df
            if files is None
            else filter_by_large_key_list(lines_df, "file_name", files)
        )
    return read_landing_folder(
        spark, f"{data_dir}/landing", feeds, encoding, numbered, files
    )


def list_delivered_files(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """List ``delivered_at`` and ``file_name`` for each file in the given feeds without opening raw files."""
    if exists(spark, table_path(data_dir, "landing_lines")):
        return read_lines(spark, data_dir, *feeds).select(_FILE_KEY).distinct()
    folders = _existing_feed_folders(spark, f"{data_dir}/landing", feeds).values()
    listings = [
        list_files(spark, folder).select(*_file_metadata_columns())
        for folder in folders
    ]
    return union_all(listings) if listings else _empty_lines_df(spark).select(_FILE_KEY)


def filter_by_feeds(lines_df: DataFrame, *feeds: str) -> DataFrame:
    return lines_df.filter(col("feed").isin(*feeds))


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str],
    encoding: str = ENCODING,
    numbered: bool = True,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read lines from the files under ``<folder>/<feed>/``, optionally restricted to ``files``.

    ``delivered_at`` is the file modification time. A line that is invalid in ``encoding`` fails the job,
    since its fields would be misaligned. An invalid document gets null text, which marks it as malformed.

    Large files are read in splits. Numbering their lines requires a checkpoint but does not shuffle
    the text; pass ``numbered=False`` if ``line_no`` is not needed.
    """
    paths = {
        feed: [path]
        for feed, path in _existing_feed_folders(spark, folder, feeds).items()
    }
    if files is not None:
        prefixes = {
            feed: f"{urlsplit(qualify_path(spark, path)).path}/"
            for feed, (path,) in paths.items()
        }
        paths = {
            feed: [
                escape_glob_path(f)
                for f in files
                if urlsplit(f).path.startswith(prefixes[feed])
            ]
            for feed in paths
        }
    if not any(paths.values()):
        return _empty_lines_df(spark)
    lines_df = union_all(
        _read_text(spark, feed_paths, feed, encoding)
        for feed, feed_paths in paths.items()
        if feed_paths
    )
    if numbered:
        lines_df = materialize(lines_df)
        offsets_df = materialize_lookup(
            compute_row_number_shifts(lines_df, "file_name", "split_start")
        )
        lines_df = lines_df.join(offsets_df, ["file_name", "split_start"])
        lines_df = lines_df.withColumn("line_no", col(POSITION) + col(SHIFT))
    return select_existing_columns(
        lines_df, ["file_name", "line_no", "feed", "delivered_at", "line_text"]
    )


def _existing_feed_folders(
    spark: SparkSession, folder: str, feeds: Sequence[str]
) -> dict[str, str]:
    if not exists(spark, folder):
        raise FileNotFoundError(f"No delivered files: {folder} does not exist")
    return {
        feed: f"{folder}/{feed}" for feed in feeds if exists(spark, f"{folder}/{feed}")
    }


def _empty_lines_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS["landing_lines"])


def _file_metadata_columns() -> tuple[Column, Column]:
    mtime_interval = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"
    )
    return expr(f"{EPOCH} + {mtime_interval}").alias("delivered_at"), col(
        "_metadata.file_path"
    ).alias("file_name")


def _read_text(
    spark: SparkSession, paths: list[str], feed: str, encoding: str
) -> DataFrame:
    text = col("value")
    if encoding.upper() != "UTF-8":
        text = decode(text.cast("binary"), encoding)
    error_message = concat(
        "_metadata.file_path",
        lit(f" is not {encoding} text; give the job its encoding"),
    )
    on_invalid = lit(None) if feed in DOCUMENT_FEEDS else raise_error(error_message)
    raw_df = spark.read.text(
        paths, wholetext=feed in DOCUMENT_FEEDS, recursiveFileLookup=True
    )
    return raw_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias(POSITION),
        lit(feed).alias("feed"),
        coalesce(try_validate_utf8(text), on_invalid).alias("line_text"),
    )
