"""Read zipped photo exports on the executors.

An archives DataFrame has ``archive_id``, ``owner_id``, ``export_account`` and ``archive_name``, plus
either ``zip_bytes`` or the columns returned by :func:`list_archives`. Members are streamed, and only
paths and metadata are shuffled. Pass large exports as files so that tasks can read them in parallel.
"""

import errno
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.text import has_extension
from medialytics.operators.hooks import FileHook, map_records
from medialytics.sources.file_tree import list_files, open_file, sha256
from medialytics.sources.staging import read_byte_range, stage_binary_column

MEDIA_EXTENSIONS = ("jpg", "jpeg", "png", "heic", "mp4", "mov")
SIDECAR_SUFFIX = ".json"
CHUNK_BYTES = 16 << 20

ARCHIVE_COLUMNS = ("archive_id", "owner_id", "export_account", "archive_name")
ENTRY_SCHEMA = """
    archive_id bigint, owner_id string, export_account string, archive_name string, split_start bigint,
    entry_no int, member_path string, kind string, size_bytes bigint, modified_at timestamp,
    checksum string, content binary, damage string"""
_CHUNK_COLUMNS = "size_bytes bigint, chunk_no int, content binary"
CHUNK_SCHEMA = f"checksum string, {_CHUNK_COLUMNS}"


def list_archives(
    spark: SparkSession, folder: str, split_bytes: int = 256 << 20
) -> DataFrame:
    """List the zip files in a folder laid out as ``OWNER/ACCOUNT/NAME.zip``.

    Each archive produces one row per split of ``split_bytes``. A split covers the members that
    start within it, so a 50 GB export is extracted by many tasks in parallel.
    """
    path_parts = F.split("relative_path", "/", 3)
    last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    splits = (
        list_files(spark, folder)
        .filter(has_extension("relative_path", ("zip",)))
        .select(
            F.xxhash64("relative_path").alias("archive_id"),
            F.get(path_parts, 0).alias("owner_id"),
            F.get(path_parts, 1).alias("export_account"),
            F.coalesce(
                F.get(path_parts, 2),
                F.raise_error(
                    F.concat("path", F.lit(" is not in an OWNER/ACCOUNT folder"))
                ),
            ).alias("archive_name"),
            "path",
            F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_bytes))).alias(
                "split_start"
            ),
        )
        .withColumn("split_end", F.col("split_start") + split_bytes)
    )
    return splits.repartition(
        workspace.get_task_count(spark), "archive_id", "split_start"
    )


def scan_entries(
    archives: DataFrame, hook: FileHook | None = None, sidecars: bool = False
) -> DataFrame:
    """Return one row per member with its checksum, including sidecar ``content`` if ``sidecars`` is set.

    Extraction errors are reported in ``damage``. An archive that cannot be opened produces one row per
    split, with ``damage`` set and no member. If given, ``hook`` runs on every readable media member.
    """
    schema = f"{ENTRY_SCHEMA}, {hook.result_columns}" if hook else ENTRY_SCHEMA
    return map_records(
        archives,
        partial(_scan, run_hook=hook and hook.guarded(), sidecars=sidecars),
        schema,
    )


def list_chunks(entries: DataFrame) -> DataFrame:
    """Explode entries to one row per ``chunk_no`` so a video of any size fits in rows. An empty file has one chunk."""
    last_chunk = F.floor(
        F.greatest(F.col("size_bytes") - 1, F.lit(0)) / CHUNK_BYTES
    ).cast("int")
    return entries.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk)))


def extract_chunks(
    archives: DataFrame, chunks: DataFrame, label: str = "checksum"
) -> DataFrame:
    """Extract the content of the given :func:`list_chunks` rows, passing the ``label`` column through.

    Archives passed as bytes are staged to files first.
    """
    if "zip_bytes" in archives.columns:
        archives = stage_binary_column(
            archives.select("archive_id", "zip_bytes"), "zip_bytes"
        ).withColumn("split_start", F.lit(0))
    split_key = ["archive_id", "split_start"]
    # The split size bounds the number of entries collected per group.
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("entry_no", "chunk_no", label))
    )
    splits = archives.join(
        chunks.groupBy(*split_key).agg(sorted_chunks.alias("wanted")), split_key
    )
    repartitioned = splits.repartition(
        workspace.get_task_count(archives.sparkSession), "path", *split_key
    )
    schema = f"{chunks.select(label).schema.toNullable().toDDL()}, {_CHUNK_COLUMNS}"
    return map_records(
        repartitioned, partial(_iter_archive_chunks, chunk_bytes=CHUNK_BYTES), schema
    )


def read_chunks(chunks: DataFrame) -> DataFrame:
    """Read the content of the given :func:`list_chunks` rows for files stored as raw bytes at ``offset`` in ``path``."""

    def read_partition(
        records: Iterator[dict], chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[dict]:
        for chunk in records:
            start = chunk["chunk_no"] * chunk_bytes
            length = min(chunk_bytes, chunk["size_bytes"] - start)
            yield chunk | {
                "content": read_byte_range(
                    chunk["path"], chunk["offset"] + start, length
                )
            }

    locations = chunks.select("checksum", "size_bytes", "chunk_no", "path", "offset")
    repartitioned = locations.repartition(
        workspace.get_task_count(chunks.sparkSession), "checksum", "chunk_no"
    )
    return map_records(repartitioned, read_partition, CHUNK_SCHEMA)


def _scan(
    archives: Iterator[dict], run_hook: Callable | None, sidecars: bool
) -> Iterator[dict]:
    for archive in archives:
        start = archive.get("split_start", 0)
        end = archive.get("split_end", float("inf"))
        base_record = {name: archive[name] for name in ARCHIVE_COLUMNS} | {
            "split_start": start
        }
        try:
            with _open_archive(archive) as zip_file:
                for entry_no, entry in enumerate(zip_file.infolist()):
                    # Clamp the offset so that an entry pointing outside the file is still reported by one split.
                    offset = max(0, min(entry.header_offset, zip_file.start_dir))
                    if start <= offset < end and not entry.is_dir():
                        yield base_record | {
                            "entry_no": entry_no
                        } | _build_member_record(
                            archive, zip_file, entry, run_hook, sidecars
                        )
        except Exception as exc:
            yield base_record | {"damage": _describe_archive_error(archive, exc)}


def _build_member_record(
    archive: dict,
    zip_file: zipfile.ZipFile,
    entry: zipfile.ZipInfo,
    run_hook: Callable | None,
    sidecars: bool,
) -> dict:
    kind = _classify_member(entry.filename)
    member = {
        "member_path": entry.filename,
        "kind": kind,
        "modified_at": _modified_at(entry),
    }
    try:
        content = zip_file.read(entry) if sidecars and kind == "sidecar" else None
        with zip_file.open(entry) if content is None else io.BytesIO(content) as file:
            member |= sha256(file) | {"size_bytes": entry.file_size, "content": content}
    except Exception as exc:
        return member | {"damage": _describe_archive_error(archive, exc, entry)}
    if run_hook and kind == "media":
        member |= run_hook(partial(zip_file.open, entry))
    return member


def _iter_archive_chunks(archives: Iterator[dict], chunk_bytes: int) -> Iterator[dict]:
    for archive in archives:
        with _open_archive(archive) as zip_file:
            for entry_no, chunks in groupby(archive["wanted"], itemgetter("entry_no")):
                entry = zip_file.infolist()[entry_no]
                with zip_file.open(entry) as file:
                    for chunk in chunks:
                        file.seek(chunk["chunk_no"] * chunk_bytes)
                        yield chunk | {
                            "size_bytes": entry.file_size,
                            "content": file.read(chunk_bytes),
                        }


@contextmanager
def _open_archive(archive: dict) -> Iterator[zipfile.ZipFile]:
    if "offset" in archive:
        source = io.BytesIO(
            read_byte_range(archive["path"], archive["offset"], archive["size_bytes"])
        )
    else:
        source = (
            open_file(archive["path"])
            if "path" in archive
            else io.BytesIO(archive["zip_bytes"] or b"")
        )
    with source, zipfile.ZipFile(source) as zip_file:
        yield zip_file


def _describe_archive_error(
    archive: dict, exc: Exception, entry: zipfile.ZipInfo | None = None
) -> str:
    """Format an error caused by a bad archive. Storage errors are re-raised so that Spark retries the task."""
    # Invalid offsets and invalid bzip2 streams are the two kinds of corruption that surface as OSError.
    is_bzip2 = entry is not None and entry.compress_type == zipfile.ZIP_BZIP2
    if (
        "path" in archive
        and isinstance(exc, OSError)
        and exc.errno != errno.EINVAL
        and not is_bzip2
    ):
        raise exc
    return f"{type(exc).__name__}: {exc}"


def _classify_member(name: str) -> str:
    name = name.lower()
    if name.endswith(SIDECAR_SUFFIX):
        return "sidecar"
    _, dot, extension = name.rpartition(".")
    return "media" if dot and extension in MEDIA_EXTENSIONS else "other"


def _modified_at(entry: zipfile.ZipInfo) -> datetime | None:
    try:
        return datetime(*entry.date_time, tzinfo=UTC)
    except ValueError:
        return None
