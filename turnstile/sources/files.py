"""Small file-system operations through Hadoop's FileSystem API, so they work
on any storage the cluster mounts (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (a move, never a copy); parents are created."""
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def join_parts(spark: SparkSession, folder: str, first_line: str, dst: str) -> None:
    """One new file ``dst`` from ``first_line`` and the part files of ``folder``,
    in order.  The parts are copied in small buffers under a hidden name, which
    the finished file then loses; an existing ``dst`` stays and fails the call."""
    parts, folder_path, jvm = _fs(spark, folder)
    fs, target, _ = _fs(spark, dst)
    if fs.exists(target):
        raise FileExistsError(dst)
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(f"{first_line}\n", "utf-8"))
        for name in sorted(str(s.getPath().getName()) for s in parts.listStatus(folder_path)):
            if name.startswith("part-"):
                source = parts.open(jvm.org.apache.hadoop.fs.Path(folder_path, name))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 16, False)
                finally:
                    source.close()
    finally:
        out.close()
    if not fs.rename(hidden, target):
        raise OSError(f"could not move {hidden} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All files below ``path``, relative to it."""
    fs, p, _ = _fs(spark, path)
    root = str(fs.getFileStatus(p).getPath())
    found, names = fs.listFiles(p, True), []
    while found.hasNext():
        names.append(str(found.next().getPath())[len(root) + 1:])
    return sorted(names)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
