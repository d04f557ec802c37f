"""Files that tasks write to storage all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from arenaflow.session import checkpoint_dir, output_root


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """The address of a new folder under the session's checkpoint folder."""
    root = checkpoint_dir(spark, f"{output_root(spark)}/arenaflow/checkpoints")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style address, and the path in it."""
    scheme, colon, rest = address.partition(":")
    if not colon:
        return fs.LocalFileSystem(), address
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def new_file(address: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """``(address, file system, path)`` of a file no other task attempt writes to.

    A task that runs again writes new files. Only those of the attempt that
    succeeds are named in the rows it returns.
    """
    system, path = open_folder(address)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{address}/{name}", system, f"{path}/{name}"
