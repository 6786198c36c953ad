"""Write web pages to WARC files with payload deduplication, and read WARC files into DataFrames.

A Parquet ``manifest`` lists the files in an archive. Each task attempt writes its own files, and only files from
attempts that Spark commits are listed, so a lost executor never exposes partial output to readers.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.llm import warc_format
from medialytics.llm.arrays import sanitize_text
from medialytics.llm.boundary_chains import SPLIT_BYTES, find_record_spans
from medialytics.operators.hooks import READ_BYTES, map_records
from medialytics.operators.joins import salted_lookup_join, union_by_name
from medialytics.sources.file_tree import create_file, open_file

# Standard WARC profile for a record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = """
    path string, offset long, length long, fields map<string, string>, payload_bytes long, payload_digest string,
    content binary, error string"""


@dataclass(frozen=True)
class ArchiveSettings:
    """Compression, file size and deduplication settings for an archive.

    Each record is a gzip member compressed at ``gzip_level``, or uncompressed if that is None. Files roll over at
    ``file_bytes``. Only payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    gzip_level: int | None = 1
    file_bytes: int = 1 << 30
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``archive_dir``, which must not hold an archive.

    Among pages with identical payloads, the highest id becomes the ``response`` and the rest ``revisit`` records.
    Null ids sort lowest, ties are broken by a hash of the URL, and duplicate rows produce duplicate records.
    Null html is treated as empty and a missing URL as ``about:blank``. Other columns are ignored, and empty input
    produces no WARC files.

    Only digests are grouped, and revisits are written from them, so heavily duplicated payloads do not cause skew.
    """
    root = _resolve_path(pages.sparkSession, archive_dir)
    content = sanitize_text("html").cast("binary")
    page_key = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.xxhash64("url", content).alias("variant"),
    )
    keyed_pages = pages.select(
        page_key.alias("page"),
        sanitize_text("url").alias("url"),
        content.alias("content"),
    )
    # SHA-1 is vulnerable to collision attacks, so a second hash must also match.
    payload_key = F.struct(
        F.sha1("content").alias("sha1"),
        F.length("content").alias("size"),
        F.xxhash64("content"),
    )
    digests = workspace.materialize(
        keyed_pages.select("page", "url", payload_key.alias("payload"))
    )
    originals = (
        digests.filter(F.col("payload.size") >= settings.min_revisit_bytes)
        .groupBy("payload")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = salted_lookup_join(
        digests, workspace.materialize(originals.drop("copies")), ["payload"], "inner"
    )
    revisits = workspace.materialize(
        duplicates.filter(F.col("page") != F.col("original"))
    )

    records = union_by_name([keyed_pages.join(revisits, "page", "left_anti"), revisits])
    writer = _WarcWriter(
        root, captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), settings
    )
    map_records(records, writer.write, "file string, size_bytes long").write.parquet(
        f"{archive_dir}/manifest"
    )


def list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` and ``size_bytes`` of each file committed to ``archive_dir`` by :func:`write_archive`."""
    manifest = spark.read.schema("file string, size_bytes long").parquet(
        f"{archive_dir}/manifest"
    )
    return manifest.select(
        F.concat(F.lit(f"{_resolve_path(spark, archive_dir)}/"), "file").alias("path"),
        "size_bytes",
    )


def read_records(
    files: DataFrame, content: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the plain or per-record compressed WARC files listed by ``path`` and ``size_bytes``.

    Each row has the record's ``path``, ``offset`` and ``length``; ``record_type``, ``record_id``, ``url``, ``page_id``
    and all header ``fields``; ``payload_bytes`` and ``payload_digest``; and, unless disabled, the payload as
    ``content``. ``error`` is set for malformed records and digest mismatches. A file with a broken record chain ends
    with one error row, because records after that offset cannot be distinguished from payload bytes.
    """

    def read_spans(spans: Iterator[dict]) -> Iterator[dict]:
        for path, file_spans in groupby(spans, itemgetter("path")):
            with io.BufferedReader(open_file(path), READ_BYTES) as file:
                yield from (
                    span | _read_record(file, span["offset"], span["length"], content)
                    for span in file_spans
                )

    records = map_records(
        find_record_spans(files, split_bytes), read_spans, _RECORD_SCHEMA
    )
    fields = F.col("fields")
    return (records if content else records.drop("content")).withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, each with the size and digest of its full payload.

    A revisit inherits these from the response it references, whose page id is returned as ``refers_to``. They are
    null if that response is not in ``records``. Raises ``ValueError`` if any record has an error.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    original_id = F.col("fields")["warc-refers-to"].alias("original_id")
    metadata, metrics = workspace.materialize_with_metrics(
        records.select(
            "page_id",
            "record_type",
            "record_id",
            original_id,
            *payload_cols,
            "path",
            "error",
        ),
        fault=F.max(F.concat("path", F.lit(": "), "error")),
    )
    if metrics["fault"]:
        raise ValueError(metrics["fault"])
    responses, revisits = (
        metadata.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select("record_id", "page_id", *payload_cols).toDF(
        "original_id", "refers_to", *payload_cols
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).dropDuplicates(["original_id"])
    resolved = union_by_name(
        [
            responses,
            salted_lookup_join(
                revisits.drop(*payload_cols), referenced, ["original_id"]
            ),
        ]
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


@dataclass(frozen=True)
class _WarcWriter:
    """Writes one task's pages to WARC files."""

    root: str
    date: str
    settings: ArchiveSettings

    def write(self, pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            filename = f"pages-{uuid.uuid4().hex}.warc{'' if self.settings.gzip_level is None else '.gz'}"
            with create_file(f"{self.root}/{filename}") as file:
                size = file.write(self._info(filename)) + file.write(
                    self._page(**first_page)
                )
                while size < self.settings.file_bytes and (page := next(pages, None)):
                    size += file.write(self._page(**page))
            yield {"file": filename, "size_bytes": size}

    def _info(self, filename: str) -> bytes:
        fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        return self._record(
            "warcinfo",
            filename,
            fields,
            b"software: medialytics\r\nformat: WARC File Format 1.1\r\n",
        )

    def _page(
        self,
        page: dict,
        url: str,
        content: bytes | None,
        payload: dict | None,
        original: dict | None,
    ) -> bytes:
        fields = {
            "WARC-Target-URI": _INVALID_URI_CHARS.sub(
                lambda match: quote(match[0]), url
            )
            or "about:blank",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        if original is None:
            fields["WARC-Payload-Digest"] = f"sha1:{warc_format.digest(content)}"
            return self._record(
                "response",
                _get_page_key(page),
                fields,
                _HTTP_HEAD % len(content) + content,
            )
        fields |= {
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(payload['sha1'])).decode()}",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(_get_page_key(original)),
        }
        return self._record(
            "revisit", _get_page_key(page), fields, _HTTP_HEAD % payload["size"]
        )

    def _record(self, record_type: str, key: str, fields: dict, block: bytes) -> bytes:
        required_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        return warc_format.encode(
            required_fields | fields, block, self.settings.gzip_level
        )

    def _record_id(self, key: str) -> str:
        """Derive a deterministic id from ``key``, so a revisit can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.root}#{key}').urn}>"


def _get_page_key(page: dict) -> str:
    return f"{page['page_id']}/{page['variant']}"


def _read_record(
    file: BinaryIO, offset: int, length: int | None, content: bool
) -> dict:
    if length is None:
        return {"error": "no whole record begins here"}
    file.seek(offset)
    try:
        record = warc_format.decode(file.read(length))
    except ValueError as exc:
        return {"error": str(exc)}
    payload = record.payload()
    expected_digest = record.fields.get("warc-payload-digest", "")
    digest = warc_format.digest(payload)
    is_verifiable = record.fields.get("warc-type") != "revisit" and re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    )
    return {
        "fields": list(record.fields.items()),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "content": payload if content else None,
        "error": (
            "the payload fails its digest"
            if is_verifiable and expected_digest != f"sha1:{digest}"
            else None
        ),
    }


def _resolve_path(spark: SparkSession, path: str) -> str:
    return workspace.qualify_path(spark, path).removeprefix("file:")
