"""File and directory helpers that use the Hadoop FileSystem API to work on any cluster storage."""

from __future__ import annotations

import atexit
import logging
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory. That
    directory is deleted when Python exits, so durable tables need an explicit output directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ratechart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def output_folder(spark: SparkSession, requested_dir: str | None) -> str:
    """Return the requested output directory, defaulting to a new path in the shared directory."""
    path = (
        str(requested_dir).rstrip("/")
        if requested_dir
        else _new_folder_path(spark, "output")
    )
    logger.info("Storing tables in %s", path)
    return path


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory for intermediate tables and delete it on exit, even after a failure.

    The name is unique, so concurrent runs cannot collide and cleanup cannot delete other data.
    """
    staging_dir = _new_folder_path(spark, "staging")
    try:
        yield staging_dir
    finally:
        fs, path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(path, True)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def total_file_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total file size in bytes, given URIs as returned by `DataFrame.inputFiles`."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    paths = (path_cls(uri_cls(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty marker file whose name records an event."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def _new_folder_path(spark: SparkSession, purpose: str) -> str:
    return posixpath.join(
        shared_folder(spark), f"ratechart-{purpose}-{uuid.uuid4().hex}"
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
