"""Directory and pointer file utilities for the file system shared by all executors.

Outputs are never deleted. An output is committed when a versioned pointer file references it, so a
failed run leaves the previous version current.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_POINTER_FILE_PATTERN = re.compile(r"(\d{8})\.json")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, made ready for `DataFrame.checkpoint`.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="custometry-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for output `name` under `out_dir`, defaulting to a new shared directory."""
    root = (
        out_dir
        or f"{ensure_checkpoint_dir(spark).rstrip('/')}/custometry/{new_run_id()}"
    )
    return f"{str(root).rstrip('/')}/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path or URL."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    folder = resolve_output_dir(spark, None, "").rstrip("/")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise RuntimeError(f"Could not make a new folder {folder}.")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def url_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of slash-separated segments in the directory's fully qualified URL."""
    return len(re.split("/+", qualify_path(spark, folder)))


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the modification time and size of a file or directory, or None if unavailable."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    mtime_and_size = status.getModificationTime(), status.getLen()
    return mtime_and_size if any(mtime_and_size) else None


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(
        entry.getPath().getName()
        for entry in entries
        if not folders_only or entry.isDirectory()
    )


def read_latest_pointer(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the version and content of the latest pointer file, or `(0, {})` if there is none."""
    matches = map(
        _POINTER_FILE_PATTERN.fullmatch, list_names(spark, f"{folder}/_pointers")
    )
    version = max((int(match.group(1)) for match in matches if match), default=0)
    if not version:
        return 0, {}
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/_pointers/{version:08d}.json"
    )
    stream = fs.open(hadoop_path)
    try:
        return version, json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_pointer(
    spark: SparkSession, folder: str, version: int, content: dict
) -> None:
    """Write a pointer file atomically. Raises if another run has already committed this version."""
    fs, target_path = _resolve_hadoop_path(
        spark, f"{folder}/_pointers/{version:08d}.json"
    )
    temp_path = target_path.suffix(f".{new_run_id()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content, indent=2, default=str).encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise RuntimeError(
            f"Another run changed {folder} meanwhile; this run's output was not put in force."
        )
