"""Copy a single file from a URL to a folder. This code runs inside Spark tasks."""

import os
import re
import sys
import time
import urllib.request
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

_CHUNK_BYTES = 1 << 16


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a plain path or a Spark-style URI."""
    if not re.match(r"\w+:/", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _open_source(url: str, timeout: float) -> BinaryIO:
    if url.startswith(("http://", "https://")):
        return urllib.request.urlopen(url, timeout=timeout)
    filesystem, path = resolve_filesystem(url.partition("?")[0])
    return filesystem.open_input_stream(path, compression=None)


def copy_to_folder(
    url: str, folder: str, file_name: str, timeout: float
) -> tuple[int, int]:
    """Stream `url` into a file, byte for byte, and return its line count and byte count.

    `url` is an HTTP(S) URL or a file in a mirror folder. Data is written to a temporary file and renamed on
    completion, so a failed, truncated or retried attempt never leaves a partial file to be loaded.
    """
    if "/" in file_name:
        raise ValueError(f"{file_name!r} is not a plain file name")
    deadline = time.monotonic() + timeout
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    line_count = byte_count = 0
    ends_mid_line = False
    with _open_source(url, timeout) as source:
        content_length = getattr(source, "length", None)
        target = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with target:
                while chunk := source.read1(_CHUNK_BYTES):
                    if time.monotonic() > deadline:
                        raise TimeoutError(f"Not done after {timeout} seconds")
                    target.write(chunk)
                    line_count += chunk.count(b"\n")
                    byte_count += len(chunk)
                    ends_mid_line = not chunk.endswith(b"\n")
            # A prematurely closed connection looks like a normal EOF, so verify the Content-Length.
            if content_length not in (None, byte_count):
                raise ConnectionError(
                    f"Got {byte_count} of the {content_length} bytes that were announced"
                )
            filesystem.move(temp_path, f"{path}/{file_name}")
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
    return line_count + ends_mid_line, byte_count


# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
