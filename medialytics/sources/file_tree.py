"""List and read folder trees on the executors.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, such as a camera's
``_DSC0001.jpg``, and cannot fit a file over 2 GB in a row. This module shuffles only paths and streams each
file in the task that needs it. A path must be mounted on every executor or be a URI that Arrow can open.
"""

import hashlib
import os
import stat
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.paths import strip_prefix
from medialytics.operators.hooks import READ_BYTES, FileHook, map_records
from medialytics.operators.joins import union_by_name

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)


def list_files(
    spark: SparkSession, root: str, folders_per_visit: int = 512
) -> DataFrame:
    """Recursively list the files under ``root`` as ``path``, ``relative_path``, ``size_bytes`` and ``modified_at``.

    The first phase lists only paths. A task walks up to ``folders_per_visit`` folders from each starting folder and
    returns the unvisited ones to be redistributed across the cluster. The second phase range-partitions the paths
    evenly and fetches their metadata, which costs one call per file. This avoids task skew from either a huge
    subtree or a single flat folder.

    Object stores return metadata with the listing. Symlinks to folders are not followed, and files deleted
    during the listing are skipped.
    """
    root = workspace.qualify_path(spark, root).removeprefix("file:").rstrip("/")
    folders = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    file_dfs = []
    while True:
        listing = map_records(
            folders, partial(_walk, limit=folders_per_visit), _ENTRY_SCHEMA
        )
        entries, metrics = workspace.materialize_with_metrics(
            listing, folders=F.count_if("is_folder")
        )
        file_dfs.append(entries.filter(~F.col("is_folder")))
        if not metrics["folders"]:
            break
        num_partitions = min(metrics["folders"], workspace.get_task_count(spark))
        folders = (
            entries.filter("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )
    repartitioned = union_by_name(file_dfs).repartitionByRange(
        workspace.get_task_count(spark), "path"
    )
    return workspace.materialize(
        map_records(repartitioned, _with_details, _ENTRY_SCHEMA)
    ).select(
        "path",
        strip_prefix("path", f"{root}/").alias("relative_path"),
        "size_bytes",
        F.timestamp_micros("modified_micros").alias("modified_at"),
    )


def apply_file_hook(files: DataFrame, hook: FileHook) -> DataFrame:
    """Run the hook on the file at each row's ``path``, adding its result columns and ``error``."""
    run_hook = hook.guarded()

    def process_partition(records: Iterator[dict]) -> Iterator[dict]:
        return (
            record | run_hook(partial(open_file, record["path"])) for record in records
        )

    repartitioned = files.repartition(
        workspace.get_task_count(files.sparkSession), "path"
    )
    return map_records(
        repartitioned,
        process_partition,
        f"{files.schema.toDDL()}, {hook.result_columns}",
    )


def open_file(path: str) -> BinaryIO:
    """Open a file for reading and seeking."""
    if "://" not in path:
        return open(path, "rb")
    filesystem, location = _parse_remote_uri(path)
    return filesystem.open_input_file(location)


def create_file(path: str) -> BinaryIO:
    """Open a new file for writing, creating its parent folders."""
    filesystem, location = _parse_remote_uri(
        path if "://" in path else f"file://{path}"
    )
    filesystem.create_dir(location.rpartition("/")[0])
    return filesystem.open_output_stream(location, compression=None)


def sha256(file: BinaryIO) -> dict:
    """Compute a file's SHA-256 ``checksum``, reading in blocks to support any file size."""
    digest = hashlib.sha256()
    while block := file.read(READ_BYTES):
        digest.update(block)
    return {"checksum": digest.hexdigest()}


CHECKSUM = FileHook(sha256, "checksum string")


def _walk(starts: Iterator[dict], limit: int) -> Iterator[dict]:
    """Walk up to ``limit`` folders breadth-first from each start, yielding files and unvisited folders."""
    for start in starts:
        queue = deque([start["path"]])
        remaining_visits = limit - 1
        while queue:
            for entry in _list_folder(queue.popleft()):
                if entry["is_folder"] and remaining_visits:
                    queue.append(entry["path"])
                    remaining_visits -= 1
                else:
                    yield entry


def _list_folder(folder: str) -> Iterator[dict]:
    """Yield a folder's entries, with file metadata only if the listing already provides it."""
    if "://" in folder:
        filesystem, location = _parse_remote_uri(folder)
        for info in filesystem.get_file_info(fs.FileSelector(location)):
            metadata = (
                {"size_bytes": info.size, "modified_micros": info.mtime_ns // 1000}
                if info.is_file
                else {}
            )
            yield {
                "path": f"{folder}/{info.base_name}",
                "is_folder": not info.is_file,
            } | metadata
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield {
                "path": f"{folder}/{entry.name}",
                "is_folder": entry.is_dir(follow_symlinks=False),
            }


def _with_details(entries: Iterator[dict]) -> Iterator[dict]:
    """Yield the entries that are regular files or symlinks to them, with their size and modification time."""
    for entry in entries:
        if entry["size_bytes"] is not None:
            yield entry
            continue
        with suppress(FileNotFoundError):
            if stat.S_ISREG((file_stat := os.stat(entry["path"])).st_mode):
                yield entry | {
                    "size_bytes": file_stat.st_size,
                    "modified_micros": file_stat.st_mtime_ns // 1000,
                }


def _parse_remote_uri(path: str) -> tuple[fs.FileSystem, str]:
    """Split a URI into a filesystem and a path. The path is unescaped, so it may contain ``%``, ``#`` or spaces."""
    scheme, _, rest = path.partition("://")
    authority, _, location = rest.partition("/")
    filesystem, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{base.rstrip('/')}/{location}"
