"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

import re
import tempfile
import threading
import uuid
import zlib
from contextlib import closing
from pathlib import Path, PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list non-empty files under ``folder``. Selecting only ``_metadata`` does not open them."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def create_marker(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def fingerprint_paths(spark: SparkSession, *paths: str) -> int:
    """Return a checksum of the size, file count and modification time of all ``paths``."""

    def get_path_stats(path: str) -> tuple[int, ...]:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if not fs.exists(hadoop_path):
            return ()
        summary = fs.getContentSummary(hadoop_path)
        return (
            summary.getLength(),
            summary.getFileCount(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        )

    return zlib.crc32(repr(list(map(get_path_stats, paths))).encode())


def list_numbered_entries(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of entries named ``<prefix><n>`` in ``path``, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def ensure_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors, configuring it for ``DataFrame.checkpoint``.

    Uses the session's ``spark.checkpoint.dir`` or the checkpoint directory already in use. Only a local
    session may leave both unset, in which case it gets a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or checkpoint_dir
            or _create_local_scratch(spark)
        )
        if checkpoint_dir is None or not _is_subpath(spark, checkpoint_dir, root):
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def _is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    child_uri, parent_uri = (
        urlsplit(qualify_path(spark, location)) for location in (path, folder)
    )
    return child_uri[:2] == parent_uri[:2] and PurePosixPath(
        child_uri.path
    ).is_relative_to(parent_uri.path)


def _create_local_scratch(spark: SparkSession) -> str:
    if not is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    scratch_uri = Path(tempfile.mkdtemp(prefix="parcelwatt-")).as_uri()
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_uri)
    fs.deleteOnExit(hadoop_path)
    return scratch_uri


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in scratch storage."""
    if output_dir is not None:
        return str(output_dir)
    return f"{ensure_scratch_root(spark)}/output-{uuid.uuid4().hex}"


def claim_folder(spark: SparkSession, folder: str, fingerprint: int) -> None:
    """Mark ``folder`` with the fingerprint of a job's inputs and settings, or raise if it has a different one."""
    if set(list_numbered_entries(spark, folder, "_settings-")) - {fingerprint}:
        raise ValueError(
            f"{folder} holds results of other settings or inputs; choose a new output folder"
        )
    create_marker(spark, f"{folder}/_settings-{fingerprint}")
