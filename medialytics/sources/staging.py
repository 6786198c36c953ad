"""Keep file contents out of shuffles: rows carry only storage locations, and tasks fetch the bytes on demand."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.operators.hooks import map_records
from medialytics.sources.file_tree import create_file, open_file
from medialytics.workspace import materialize, create_scratch_folder, get_task_count


def stage_binary_column(df: DataFrame, column: str) -> DataFrame:
    """Write a binary column to scratch files, one per task, and materialize the remaining columns.

    ``column`` is replaced by ``path``, ``offset`` and ``size_bytes``. Nulls are staged as empty bytes.
    """
    staging_folder = create_scratch_folder(df.sparkSession).removeprefix("file:")

    def write_partition(records: Iterator[dict]) -> Iterator[dict]:
        path = f"{staging_folder}/{uuid.uuid4().hex}"
        offset = 0
        with create_file(path) as file:
            for record in records:
                size = file.write(record.pop(column) or b"")
                yield record | {"path": path, "offset": offset, "size_bytes": size}
                offset += size

    schema = f"{df.drop(column).schema.toNullable().toDDL()}, path string, offset bigint, size_bytes bigint"
    return materialize(map_records(df, write_partition, schema))


def read_byte_range(path: str, offset: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file, starting at ``offset``."""
    with open_file(path) as file:
        file.seek(offset)
        return file.read(length)


def fetch_files(chunks: DataFrame, magic_bytes: bytes = b"") -> DataFrame:
    """Reassemble files as ``checksum`` and ``content``, given the Parquet ``file`` and ``row_no`` of each ``chunk_no``.

    Only chunk locations are shuffled. Each task processes its files in storage order and reads a row group once.
    If a file does not start with ``magic_bytes`` (a long video, for example), only its first chunk is fetched.
    """

    def fetch_partition(records: Iterator[dict]) -> Iterator[dict]:
        with ExitStack() as stack:

            @lru_cache(maxsize=1)
            def open_parquet(uri: str) -> tuple[pq.ParquetFile, np.ndarray]:
                stack.close()
                parquet_file = pq.ParquetFile(
                    stack.enter_context(open_file(unquote(uri).removeprefix("file:")))
                )
                row_counts = [
                    parquet_file.metadata.row_group(i).num_rows
                    for i in range(parquet_file.num_row_groups)
                ]
                return parquet_file, np.cumsum([0, *row_counts])

            @lru_cache(maxsize=1)
            def read_row_group(uri: str, row_group: int) -> pa.ChunkedArray:
                return open_parquet(uri)[0].read_row_group(
                    row_group, ["content"], use_threads=False
                )["content"]

            def read_chunk(uri: str, row_no: int) -> bytes:
                row_offsets = open_parquet(uri)[1]
                row_group = int(np.searchsorted(row_offsets, row_no, "right")) - 1
                return read_row_group(uri, row_group)[
                    row_no - row_offsets[row_group]
                ].as_py()

            for record in records:
                chunk_contents = (
                    read_chunk(location["file"], location["row_no"])
                    for location in record["places"]
                )
                first_chunk = next(chunk_contents)
                content = (
                    b"".join([first_chunk, *chunk_contents])
                    if first_chunk.startswith(magic_bytes)
                    else first_chunk
                )
                yield {"checksum": record["checksum"], "content": content}

    locations = F.sort_array(
        F.collect_list(F.struct("chunk_no", "file", "row_no"))
    ).alias("places")
    files = (
        chunks.groupBy("checksum")
        .agg(locations)
        .repartitionByRange(get_task_count(chunks.sparkSession), "places")
    )
    return map_records(
        files.sortWithinPartitions("places"),
        fetch_partition,
        "checksum string, content binary",
    )
