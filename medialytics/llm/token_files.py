"""Compressed token id files with random access to individual documents.

Files use the Zstandard seekable format, so any Zstandard tool can decompress them to the raw ids::

    frame ... frame     whole documents as little-endian ids; each frame is compressed independently
    skippable frame     compressed 64-bit integers: the bytes per id, then each document's id and length
    skippable frame     seek table: each frame's compressed size, raw size and low 32 bits of XXH64, then a footer

A Parquet ``manifest`` lists the files in order. Each task attempt writes its own files, and only files from
committed attempts are listed, so a lost executor never exposes partial output to readers.
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medialytics.llm.arrays import (
    to_binary_array,
    batch_by_size,
    lengths_to_offsets,
    expand_ranges,
    sanitize_text,
    iter_text_batches,
)
from medialytics.llm.tokens import ID_TYPE, BATCH_BYTES, BroadcastTokenizer
from medialytics.operators.running import as_of
from medialytics.sources.file_tree import create_file, open_file
from medialytics.workspace import qualify_path, get_task_count

# Magic numbers and layouts of the Zstandard seekable format.
_DOCUMENT_LIST_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_SIZE = "<II", 8
_FOOTER, _FOOTER_SIZE = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# Approximate limit on documents per file, since a task holds the file's document list in memory.
# Past the limit, the task rolls over to a new file at the next distinct id.
FILE_DOCS = 1 << 18

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, documents long, tokens long"
)


def write_token_files(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    folder: str,
    frame_tokens: int = 1 << 15,
    level: int = 1,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids under ``folder`` ordered by ``doc_id``.

    A frame holds whole documents totalling up to ``frame_tokens``, or one longer document. Null text is treated
    as empty. Rows with duplicate ids are all written, ordered by text. Rows with a null id are dropped because
    they could not be looked up. Other columns are ignored, and empty input produces an empty manifest. Fails if
    the folder already has a manifest.
    """
    root = qualify_path(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        while batch is not None:
            file_name = f"tokens-{batch['doc_id'][0]}-{uuid.uuid4().hex}.zst"
            doc_ids = []
            doc_count = 0
            with create_file(f"{root}/{file_name}".removeprefix("file:")) as stream:
                writer = TokenFileWriter(
                    stream,
                    max(tokenizer.encoder().highest_id, eos_id),
                    frame_tokens,
                    level,
                )
                while batch is not None and (
                    doc_count < FILE_DOCS
                    or batch["doc_id"][0].as_py() == doc_ids[-1][-1]
                ):
                    doc_ids.append(batch["doc_id"].to_numpy().copy())
                    for texts in iter_text_batches(batch["text"], BATCH_BYTES):
                        writer.add(*tokenizer.encode(texts, eos_id))
                    batch, doc_count = next(batches, None), doc_count + len(batch)
                token_count = writer.finish(np.concatenate(doc_ids))
            entry = {
                "file": file_name,
                "first_id": doc_ids[0][0],
                "last_id": doc_ids[-1][-1],
                "documents": doc_count,
            }
            yield pa.RecordBatch.from_pylist([{**entry, "tokens": token_count}])

    valid_docs = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text"
    )
    partitioned = valid_docs.repartitionByRange("doc_id").withColumn(
        "text", sanitize_text("text")
    )
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    start = F.sum("tokens").over(Window.orderBy("first_id")) - F.col("tokens")
    manifest.withColumn("start", start).write.parquet(f"{root}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset across all files), ``n_tokens`` and binary ``ids``.

    If ``wanted`` is given, only documents whose ``doc_id`` it contains are returned, and only their frames are
    fetched and decompressed. A frame checksum mismatch fails the job.
    """
    root = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{root}/{entry['file']}".removeprefix("file:")) as file:
                yield from TokenFileReader(file).documents(
                    entry.get("doc_ids"), entry["start"]
                )

    files = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{root}/manifest"
    )
    if wanted is not None:
        requested_ids = wanted.select(F.col("doc_id").cast("long")).dropna().distinct()
        with_entries = as_of(
            requested_ids,
            files.withColumnRenamed("first_id", "doc_id"),
            [],
            "doc_id",
            "entry",
        )
        in_range = with_entries.filter(F.col("doc_id") <= F.col("entry.last_id"))
        files = in_range.groupBy("entry.file", "entry.start").agg(
            F.collect_list("doc_id").alias("doc_ids")
        )
    return files.repartition(get_task_count(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Writes one token file to a stream, using two bytes per id if ``max_token_id`` fits in 16 bits."""

    def __init__(
        self, stream: BinaryIO, max_token_id: int, frame_tokens: int, level: int
    ):
        self._stream = stream
        self._frame_tokens = frame_tokens
        self._id_type = np.dtype("<u2") if max_token_id < 1 << 16 else ID_TYPE
        self._compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self._entries, self._lengths = [], []

    def add(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append the documents in ``ids``, delimited by ``offsets``."""
        self._lengths.append(np.diff(offsets))
        for doc_range in batch_by_size(self._lengths[-1], self._frame_tokens):
            plain = (
                ids[offsets[doc_range.start] : offsets[doc_range.stop]]
                .astype(self._id_type)
                .tobytes()
            )
            self._append(self._compress(plain), plain)

    def finish(self, doc_ids: np.ndarray) -> int:
        """Write the list of added documents and the seek table, and return the total token count."""
        lengths = np.concatenate(self._lengths)
        doc_list = np.append(
            self._id_type.itemsize, np.column_stack([doc_ids, lengths])
        ).astype("<i8")
        self._append(
            _build_skippable_frame(
                _DOCUMENT_LIST_MAGIC, self._compress(doc_list.tobytes())
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )
        return int(lengths.sum())

    def _append(self, frame: bytes, plain: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(plain), _checksum(plain)))


class TokenFileReader:
    """Reads documents from an open token file. Only the seek table and document list are loaded up front."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        table_end = file.seek(0, os.SEEK_END) - _FOOTER_SIZE
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_SIZE)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise ValueError("the token file does not end in a seek table")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._byte_offsets = lengths_to_offsets(self._entries["stored"])
        doc_list = np.frombuffer(
            self._decompress(self._stored(num_frames - 1)[_HEADER_SIZE:]), "<i8"
        )
        self._id_type = np.dtype(f"<u{doc_list[0]}")
        self._doc_ids = doc_list[1::2]
        self._lengths = doc_list[2::2]

    def documents(
        self, doc_ids: Iterable[int] | None = None, start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents with the given ids (all by default), in the schema of :func:`read_token_files`."""
        doc_indices = (
            np.arange(len(self._doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(self._doc_ids, doc_ids))
        )
        doc_starts = lengths_to_offsets(self._lengths)[doc_indices]
        frame_starts = (
            lengths_to_offsets(self._entries["plain"]) // self._id_type.itemsize
        )
        frame_numbers, first_indices = np.unique(
            np.searchsorted(frame_starts, doc_starts, "right") - 1, return_index=True
        )
        for frame_number, positions in zip(
            frame_numbers, np.split(np.arange(len(doc_indices)), first_indices[1:])
        ):
            lengths = self._lengths[doc_indices[positions]]
            ids = self.frame(frame_number)[
                expand_ranges(
                    doc_starts[positions] - frame_starts[frame_number], lengths
                )
            ].astype(ID_TYPE)
            columns = [
                self._doc_ids[doc_indices[positions]],
                start + doc_starts[positions],
                lengths,
                to_binary_array(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def frame(self, number: int) -> np.ndarray:
        """Return the token ids of one frame, verifying its checksum against the seek table."""
        plain = self._decompress(self._stored(number))
        if _checksum(plain) != self._entries["checksum"][number]:
            raise ValueError(f"frame {number} of the token file fails its checksum")
        return np.frombuffer(plain, self._id_type)

    def _stored(self, number: int) -> bytes:
        return self._read(self._byte_offsets[number], self._entries["stored"][number])

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF
