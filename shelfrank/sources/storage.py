"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# File streams process a backlog in micro-batches of about 16 GB. They also accept files of any age, since by
# default Spark skips files more than a week older than the newest one.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 16 * 2**30, "maxFileAge": "36500d"}


class MissingInputError(FileNotFoundError):
    """Raised when an input does not exist or the job that writes it has not finished."""


def join_path(folder: str, *parts: str) -> str:
    """Join parts of a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{path} is missing")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (resolve(spark, path) for path in (first, second))
    return (
        len(
            {
                file_system.makeQualified(hadoop_path).toString()
                for file_system, hadoop_path in resolved
            }
        )
        == 1
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, meaning its write completed."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a success marker to a folder that was written in several steps."""
    write_text(spark, join_path(folder, SUCCESS_MARKER), "")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``MissingInputError`` if ``folder`` has no success marker."""
    if not is_complete(spark, folder):
        raise MissingInputError(f"{folder} is missing or was not written to its end")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder`` that have a success marker."""
    file_system, pattern = resolve(spark, join_path(folder, "*", SUCCESS_MARKER))
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a string that changes when ``path`` is rewritten, or ``None`` if the path does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    last_modified = max(
        (
            status.getModificationTime()
            for status in file_system.listStatus(hadoop_path)
        ),
        default=0,
    )
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {last_modified}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
