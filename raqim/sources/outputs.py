"""Output folders: which ones this process may replace.

A job may rewrite an output it wrote earlier in the same run, but it never
removes a folder it did not make: writing to any other existing path fails
and leaves that path as it was.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_WRITTEN: set[str] = set()


def _key(path: str) -> str:
    return path.rstrip("/")


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in any store that Spark can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(found) and len(store.listStatus(found)) > 0


def require_writable(spark: SparkSession, *paths: str) -> None:
    """Stop before a long computation if its output could not be written."""
    for path in paths:
        if not written_this_run(path) and has_files(spark, path):
            raise FileExistsError(f"{path} exists and was not written in this run; choose a new output folder")


def write_mode(path: str) -> str:
    """``overwrite`` for a path written earlier in this run, else
    ``errorifexists``."""
    return "overwrite" if _key(path) in _WRITTEN else "errorifexists"


def remember(path: str) -> None:
    """Record that this run wrote ``path``."""
    _WRITTEN.add(_key(path))


def written_this_run(path: str) -> bool:
    return _key(path) in _WRITTEN
