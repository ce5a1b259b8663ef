"""Directory listings and small JSON documents, accessed through the Hadoop FileSystem API."""

import json
import posixpath
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return posixpath.join(folder, *parts)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether both paths exist and resolve to the same file or directory."""
    fs_path_pairs = [get_fs_and_path(spark, path) for path in (first, second)]
    resolved_paths = [
        fs.resolvePath(hadoop_path).toString()
        for fs, hadoop_path in fs_path_pairs
        if fs.exists(hadoop_path)
    ]
    return len(resolved_paths) == 2 and resolved_paths[0] == resolved_paths[1]


def fingerprint_files(spark: SparkSession, *paths: str) -> int | None:
    """Hash the path, size and modification time of all files under `paths`, or return None if a path is missing.

    The fingerprint changes when a file is added, replaced or deleted. File contents are not read.
    """
    if not all(exists(spark, path) for path in paths):
        return None
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    content = json.dumps(record, indent=2).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a new JSON document atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
    temp_path = join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, record)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was published by another writer")
