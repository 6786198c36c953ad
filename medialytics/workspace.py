"""Helpers for shared storage and for materializing intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from medialytics.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch: ContextVar[list | None] = ContextVar("scoped_scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines see: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="medialytics-"))
    return sc.getCheckpointDir()


def make_unique_folder_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder URI under the shared folder."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/medialytics/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    folder = make_unique_folder_uri(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scoped_folders := _scoped_scratch.get()) is not None:
        scoped_folders.append((fs, hadoop_path))
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a folder from :func:`create_scratch_folder` and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts only small tables.
    Shuffle files are cleaned up immediately, so a multi-step job needs only enough disk for its largest step.
    """
    spark = rows.sparkSession
    scratch_folder = create_scratch_folder(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").parquet(scratch_folder)
    return spark.read.schema(rows.schema).parquet(scratch_folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so that streaming jobs do not accumulate them."""
    scoped_folders = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for fs, hadoop_path in scoped_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and then deleting the earlier intermediate tables."""
    result_folders = []
    for step in steps:
        with scratch_scope():
            scoped_folders = _scoped_scratch.get()
            scoped_folders += result_folders
            rows = materialize(step(rows))
            result_folders = [scoped_folders.pop()]
    if (outer_folders := _scoped_scratch.get()) is not None:
        outer_folders += result_folders
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism to use for work that is expensive relative to its input size."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not len(statuses):
        return []
    # Fetch all paths as a single "{path,path}" string to avoid one Py4J call per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
