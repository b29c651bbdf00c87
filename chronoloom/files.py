"""File system helpers built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob syntax."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given a URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_completed_folders(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of the folders directly under `parent` that contain a `_SUCCESS` marker."""
    success_markers = _glob_status(spark, parent, f"{prefix}*/_SUCCESS")
    if not success_markers:
        return []
    # Fetch all paths as one string, since each Py4J round trip costs far more than listing a folder.
    apache = spark._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(success_markers)
    )
    return sorted(re.findall(r"([^/]+)/_SUCCESS[,}]", listing))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path = resolve_hadoop_path(spark, src)
    if not fs.rename(src_path, resolve_hadoop_path(spark, dst)[1]):
        raise OSError(f"{src} could not be renamed to {dst}")


def is_plain_parquet_dir(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` directly contains Parquet files or partition folders."""
    return bool(_glob_status(spark, folder, "{*.parquet,*=*}"))


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or []
