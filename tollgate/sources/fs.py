"""Small file-system checks through the Hadoop FileSystem of the session.

They work on any URI the cluster can reach (HDFS, object stores, local files).
Only listing and existence checks live here; writing and overwriting go through
Spark's own writers.
"""

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def holds_data(spark: SparkSession, path: str, skip: tuple[str, ...] = ()) -> bool:
    """True if ``path`` holds a data file, ignoring hidden files and ``skip`` folders."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    stack = [p]
    while stack:
        for s in fs.listStatus(stack.pop()):
            name = s.getPath().getName()
            if name.startswith(("_", ".")) or name in skip:
                continue
            if s.isDirectory():
                stack.append(s.getPath())
            else:
                return True
    return False
