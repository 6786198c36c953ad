"""Running a caller's Python function on files, inside the tasks that read them."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medialytics.sources import png

READ_BYTES = 1 << 20

_BATCH_ROWS = 4096
_BATCH_BYTES = 32 << 20

# The bytes that open and close a JPEG.
_JPEG_START = bytes.fromhex("FF D8 FF")
_JPEG_END = bytes.fromhex("FF D9")


@dataclass(frozen=True)
class FileHook:
    """A function from an open binary file to a mapping, and the columns of that mapping as DDL."""

    function: Callable[..., Mapping]
    columns: str

    @property
    def result_columns(self) -> str:
        return f"{self.columns}, error string"

    @property
    def result_names(self) -> list[str]:
        return StructType.fromDDL(self.result_columns).names

    def guarded(self) -> Callable[..., dict]:
        """The function for use in tasks: given a way to open a file, its result or its ``error``."""
        function = self.function
        result_type = pa.struct(to_arrow_schema(StructType.fromDDL(self.columns)))

        def run(open_file: Callable[[], BinaryIO], *arguments) -> dict:
            try:
                with open_file() as file:
                    # Converting here blames a result of the wrong type on its file, not on the batch.
                    return pa.scalar(
                        dict(function(file, *arguments)), result_type
                    ).as_py()
            except Exception as failure:
                return {"error": str(failure) or type(failure).__name__}

        return run


def map_records(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Pass each partition through ``function`` as dicts, for work whose unit is a file and not a value.

    Results leave in Arrow batches that are limited in bytes too, since they may carry file contents.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for result in function(
            record for batch in batches for record in batch.to_pylist()
        ):
            pending.append(result)
            size += len(result.get("content") or b"")
            if len(pending) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return rows.mapInArrow(run, struct)


def sniff_media(file: BinaryIO) -> dict:
    """Name a photo's or video's format from its bytes, or fail with what is wrong with it."""
    head = file.read(8)
    if not head:
        raise ValueError("empty")
    if head.startswith(_JPEG_START):
        tail = head
        while block := file.read(READ_BYTES):
            tail = tail[-1:] + block
        if not tail.endswith(_JPEG_END):
            raise ValueError("truncated")
        return {"media_format": "jpeg"}
    if head == png.SIGNATURE:
        return {"media_format": "png"}
    if head[4:] == b"ftyp":
        return {"media_format": "iso_media"}
    raise ValueError("unknown_format")


MEDIA_CHECK = FileHook(sniff_media, "media_format string")
