"""Replacing a Parquet table, or one run date of it, as a whole at its fixed path.

A table is written to a hidden folder beside its path and then renamed into
place. A writer that stops half-way leaves only a hidden folder, and of two
writers at once the last one's table stays, never a mix. The table that stood
there before is renamed to ``.replaced-...`` in the same folder and left for an
operator to remove. Readers use plain
``spark.read.parquet``. Between the two renames the path does not exist for a
moment; a reader that starts just then fails and can try again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """Hadoop's file context, which refuses to rename onto a path that exists, and a maker of its paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    fs_uri = hadoop.Path(path).getFileSystem(conf).getUri()
    return hadoop.FileContext.getFileContext(fs_uri, conf), hadoop.Path


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _files(spark, path)
    return files.util().exists(at(path))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders under ``path``; none if it does not exist."""
    files, at = _files(spark, path)
    if not files.util().exists(at(path)):
        return []
    found = [s.getPath().getName() for s in files.util().listStatus(at(path)) if s.isDirectory()]
    return sorted(n for n in found if not n.startswith((".", "_")))


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    """Renames a folder; False if the source is gone or the target exists."""
    from py4j.protocol import Py4JJavaError

    files, at = _files(spark, target)
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename
    none = spark.sparkContext._gateway.new_array(kind, 0)
    try:
        files.rename(at(source), at(target), none)
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() in ("FileAlreadyExistsException", "FileNotFoundException"):
            return False
        raise
    return True


def beside(path: str, label: str) -> str:
    """A new hidden name in the folder that holds ``path``."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{parent}/.{label}-{name.replace('=', '-')}-{stamp}-{uuid.uuid4().hex[:8]}"


def put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Makes the folder ``staged`` the one at ``path``; what stood there is kept under a hidden name."""
    path = path.rstrip("/")
    parent = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getParent()
    parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(parent)
    while not _rename(spark, staged, path):
        if not exists(spark, staged):
            raise FileNotFoundError(staged)
        _rename(spark, path, beside(path, "replaced"))


def replace_table(df: DataFrame, path: str) -> None:
    """Makes ``df`` the Parquet table at ``path``, which it may itself be read from."""
    staged = beside(path, "staged")
    df.write.mode("errorifexists").parquet(staged)
    put_in_place(df.sparkSession, staged, path)
