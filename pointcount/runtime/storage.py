"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Spark creates this marker when a write completes. Clusters can disable it, so writers enable it
# explicitly with the option below.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SPARK_FILE_PREFIXES = ("part-", ".part-", "_", "._", ".spark-")


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as file sources report it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, dataset: str) -> bool:
    """Return whether ``dataset`` has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, join(dataset, SUCCESS_MARKER))


def ensure_safe_to_overwrite(df: DataFrame, dataset: str) -> None:
    """Raise if writing ``df`` would overwrite its own input or anything but a Spark dataset.

    Overwrite mode clears the directory before any rows are read, so this check prevents data loss
    from a mistyped output path.
    """
    spark = df.sparkSession
    fs, hadoop_path = get_fs_and_path(spark, dataset)
    if not fs.exists(hadoop_path):
        return
    folder = f"{qualify_path(spark, dataset)}/"
    input_paths = (unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles())
    if any(f"{path}/".startswith(folder) for path in input_paths):
        raise ValueError(f"Not replacing {dataset}: the new rows are read from there")
    if is_complete(spark, dataset):
        return
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if not (
            name.startswith(_SPARK_FILE_PREFIXES)
            or (entry.isDirectory() and "=" in name)
        ):
            raise FileExistsError(
                f"Not replacing {dataset}: {name} was not written by Spark"
            )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in fs.globStatus(hadoop_path) or ()
    )


def list_dirs_with_marker(spark: SparkSession, root: str, marker: str) -> list[str]:
    """Return the names of the directories directly under ``root`` that contain ``marker``."""
    return [path.split("/")[-2] for path in glob_paths(spark, join(root, "*", marker))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
