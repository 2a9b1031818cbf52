"""Read and write individually named files from tasks, which Spark's readers and writers don't support."""

import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from `termcast.sources.files.qualify_path`."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so failed or retried tasks leave no partial file at `path`."""
    directory, name = os.path.split(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    store.create_dir(directory)
    with store.open_output_stream(temp_path, buffer_size=2**16) as stream:
        yield stream
    store.move(temp_path, path)
