"""Executor-side file listing by path range."""

import importlib
import os
from collections.abc import Iterator
from itertools import takewhile

from pyarrow import fs

# Stores that support paginated listing. Others fall back to Arrow, which can only list an entire folder.
RANGED_STORES = ("local", "s3")


def list_paths(
    filesystem: fs.FileSystem, folder: str, after: str, until: str | None
) -> Iterator[str]:
    """List file paths under a folder in the range (``after``, ``until``], unbounded if ``until`` is None."""

    def within_upper_bound(path: str) -> bool:
        return until is None or path <= until

    if filesystem.get_file_info(folder).is_file:
        paths = [folder]
    elif filesystem.type_name == "local":
        paths = _walk(folder)
    elif filesystem.type_name == "s3":
        paths = takewhile(within_upper_bound, _list_s3_paths(folder, after))
    else:
        paths = (
            info.path
            for info in filesystem.get_file_info(
                fs.FileSelector(folder, recursive=True)
            )
            if info.is_file
        )
    return (path for path in paths if after < path and within_upper_bound(path))


def _walk(folder: str) -> Iterator[str]:
    for entry in os.scandir(folder):
        yield from _walk(entry.path) if entry.is_dir() else [entry.path]


def _list_s3_paths(folder: str, after: str) -> Iterator[str]:
    """Yield sorted S3 paths following ``after``. Requires ``boto3`` because Arrow has no StartAfter option."""
    bucket, _, prefix = folder.partition("/")
    paginator = (
        importlib.import_module("boto3").client("s3").get_paginator("list_objects_v2")
    )
    for page in paginator.paginate(
        Bucket=bucket, Prefix=f"{prefix}/", StartAfter=after.partition("/")[2]
    ):
        yield from (
            f"{bucket}/{item['Key']}"
            for item in page.get("Contents", ())
            if not item["Key"].endswith("/")
        )
