"""Access to shared storage from Python code that runs inside tasks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Executors may not have this package installed; pickling by value ships the function itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filesystem(path: str):
    """The file system that holds ``path``, and the path as it names it."""
    import pyarrow.fs as pafs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)
