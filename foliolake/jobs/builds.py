"""Versioned builds of multi-table indexes. Each build has its own directory, so searches never mix versions."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from foliolake.sources.folders import Folder
from foliolake.sources.lake import Lake

_FINISHED = "_FINISHED"


@contextmanager
def new_build(lake: Lake, index: str) -> Iterator[str]:
    """Yield the lake-relative path for a new index build, which becomes current if the block succeeds."""
    build_path = f"{index}/{time.time_ns()}"
    yield build_path
    Folder(lake.spark, f"{lake.root}/{build_path}").touch(_FINISHED)


def get_latest_build_path(lake: Lake, index: str) -> str:
    """Return the lake-relative path of the index's latest completed build."""
    index_dir = Folder(lake.spark, f"{lake.root}/{index}")
    for build_id in reversed(index_dir.names()):
        if (index_dir / build_id / _FINISHED).exists():
            return f"{index}/{build_id}"
    raise ValueError(f"{lake.root} has no index at {index}; build one first")
