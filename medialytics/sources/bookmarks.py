"""Job bookmarks that let an incremental job read only the rows written since its last run."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.sources.store import RevisionLog, publish, read_published


class Bookmark:
    """Track which table files a job has processed, with the state stored at ``path``.

    Data files are immutable and their names are unique per write, so a file listing is enough to identify new rows.
    Rows count as unprocessed until the job calls :meth:`advance`. With ``rewind``, all rows count as unprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, rewind: bool = False):
        self._spark = spark
        self._path = path
        self._read = set()
        self._present = set()
        if RevisionLog(spark, path).current() and not rewind:
            self._read = set(
                read_published(spark, path).toArrow()["file_name"].to_pylist()
            )

    def unread(self, df: DataFrame) -> DataFrame:
        """Filter a plain file scan to the rows in unprocessed files. Processed files are not opened."""
        file_names = _list_input_file_names(df)
        self._present |= file_names
        new_file_names = sorted(file_names - self._read)
        return (
            df.filter(F.col("_metadata.file_name").isin(new_file_names))
            if new_file_names
            else df.limit(0)
        )

    def unread_files(self, df: DataFrame) -> list[str]:
        """Return the URIs of the unprocessed input files of ``df`` without opening any file."""
        uris = df.inputFiles()
        self._present.update(map(_get_file_name, uris))
        return [uri for uri in uris if _get_file_name(uri) not in self._read]

    def all_unread(self, df: DataFrame) -> bool:
        """Return whether every input file of ``df`` is unprocessed, as on the first run or after a table rewrite."""
        return self._read.isdisjoint(_list_input_file_names(df))

    def advance(self) -> None:
        """Mark everything returned by :meth:`unread` and :meth:`unread_files` as processed."""
        if self._present != self._read:
            file_names = pa.table(
                {"file_name": pa.array(sorted(self._present), pa.string())}
            )
            publish(self._spark.createDataFrame(file_names).coalesce(1), self._path)


def _list_input_file_names(df: DataFrame) -> set[str]:
    return set(map(_get_file_name, df.inputFiles()))


def _get_file_name(uri: str) -> str:
    return uri.rpartition("/")[2]
