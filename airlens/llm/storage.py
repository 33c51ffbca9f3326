"""Files that tasks write and read themselves, on any storage that pyarrow knows by URI."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A URI for a file of this task attempt. Attempts never share a file: what a failed or doubled
    attempt leaves is never listed, since tables of files hold only what finished attempts return."""
    files, path = locate(folder)
    files.create_dir(path, recursive=True)
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
