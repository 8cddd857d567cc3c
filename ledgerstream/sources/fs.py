"""Small file-system operations through Hadoop's FileSystem, so they work on any store
Spark can reach (local disk, HDFS, object stores).  Only names and tiny markers pass
through the driver; data always moves through Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_HANDLES: dict = {}


def _jvm_handles(spark: SparkSession):
    """JVM classes resolved once per session: each dotted lookup is a gateway call."""
    key = id(spark.sparkContext)
    if key not in _HANDLES:
        jvm = spark.sparkContext._jvm
        _HANDLES[key] = (jvm, jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration())
    return _HANDLES[key]


def _fs(spark: SparkSession, path: str):
    jvm, path_class, conf = _jvm_handles(spark)
    hpath = path_class(path)
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it if present."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file aside and move it over ``path`` in one step, so that readers and
    a crash meet either the old text or the new one."""
    aside = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, aside, text)
    fs, target, jvm = _fs(spark, path)
    _, path_class, conf = _jvm_handles(spark)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(path_class(aside), target, options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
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


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library created in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
