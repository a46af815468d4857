"""Directory listing and marker file helpers that use the same Hadoop filesystems as Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of the files under an existing directory."""
    filesystem, hadoop_path = resolve(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the sorted partition values from ``<column>=<value>`` subdirectory names."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in list_dir(spark, directory)
        if name.startswith(prefix)
    ]


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any file that Spark would read in an existing directory, or None."""
    filesystem, hadoop_path = resolve(spark, directory)
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            return f"{directory}/{name}"
    return None


def atomic_rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename a fully written file or directory. Fails if the target already exists."""
    filesystem, source = resolve(spark, source_path)
    _, target = resolve(spark, target_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"cannot publish {source_path} as {target_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
