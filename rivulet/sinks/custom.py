"""Caller-supplied writers with open, process and close steps, and a folder writer built on them.

A writer factory is called once per task. ``open(partition_id, attempt)`` comes before
the first row, ``process(row)`` gets each row once, and ``close(error)`` runs after the
last row, and also when the task fails. Writers that stage output per attempt and
publish it in ``close`` leave no duplicates behind a retried task.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_with(df: DataFrame, writer_factory: Callable[[], object]) -> None:
    """Send every row of ``df`` through a fresh writer per task."""

    def run(rows):
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        writer = writer_factory()
        error = None
        try:
            writer.open(pid, attempt)
            for row in rows:
                writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; the folder must be on a file system every executor mounts."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"FolderWriter needs a mounted file system path, got {path}")
    return path


class FolderWriter:
    """Writes each task's rows as JSON lines to ``<folder>/part-<partition>.jsonl``.

    Rows go to a file private to the attempt. On success, ``close`` renames it over the
    partition's file, so a retried task replaces the earlier attempt's output instead of
    adding to it. On failure the private file is removed.
    """

    def __init__(self, folder: str):
        self.folder = local_path(folder)
        self.path = None
        self.tmp = None
        self.handle = None

    def open(self, partition_id: int, attempt: int) -> None:
        os.makedirs(self.folder, exist_ok=True)
        self.path = os.path.join(self.folder, f"part-{partition_id:05d}.jsonl")
        self.tmp = os.path.join(self.folder, f".part-{partition_id:05d}-{attempt}-{uuid.uuid4().hex}.tmp")
        self.handle = open(self.tmp, "w", encoding="utf-8")

    def process(self, row) -> None:
        self.handle.write(json.dumps(row.asDict(), ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        self.handle.close()
        if error is None:
            os.replace(self.tmp, self.path)
        else:
            os.remove(self.tmp)
