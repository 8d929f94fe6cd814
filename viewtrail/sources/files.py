"""Small-file I/O and directory listings on any file system Spark supports (HDFS, S3, local)."""

import hashlib
import re

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    if not str(folder):
        raise ValueError("the folder must not be empty")
    return "/".join([str(folder).rstrip("/"), *parts])


def check_folder_name(name: str) -> None:
    """Reject names that would create a hidden directory or allow path traversal."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"{name!r} must be a letter or digit followed by such, '_', '.' or '-'"
        )


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def check_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Reject an output path containing the input, which Spark would delete before reading it."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = locate(spark, path)
        return f"{fs.makeQualified(hadoop_path)}/"

    if qualify_path(input_path).startswith(qualify_path(output_path)):
        raise ValueError(f"writing {output_path} would replace the input {input_path}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def listing_digest(spark: SparkSession, pattern: str) -> str:
    """Hash the paths, sizes and modification times of all files at or under the matching paths."""
    fs, hadoop_path = locate(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or [])
    entries = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            entries.append(
                f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            )
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
