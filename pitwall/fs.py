"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for every URI scheme the cluster can read (local, HDFS, object
stores) because they go through the JVM's Hadoop client rather than the
Python process's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (markers and pointers, never data)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_table(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``.

    Tables are only ever created by a completed Spark write (the writer
    commits the folder at job end), so the folder's presence is the marker;
    dynamic partition overwrites do not leave a ``_SUCCESS`` file behind.
    """
    return exists(spark, path.rstrip("/"))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(name for st in fs.listStatus(hpath)
                  if not st.isDirectory() and not (name := st.getPath().getName()).startswith(("_", ".")))
