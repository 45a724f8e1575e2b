"""Single files in storage that every executor reaches: mounted folders and object stores.

An address is a path or a URI such as `file:///landing`, `s3a://bucket/landing`,
`gs://...`, `abfss://...` or `hdfs://...`. Others raise `ValueError`, so that no
file ends up in a local folder by mistake.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs

CHUNK = 1 << 20


def storage(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    if not re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", address):
        return fs.LocalFileSystem(), address
    try:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "file:///", address)))
    except pa.ArrowInvalid as problem:
        raise ValueError(f"no way to write to {address}: {problem}") from problem


def put_file(files: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write a file as a whole or not at all, read it back, and return its size and SHA-256.

    An earlier file at the path is replaced. In a folder the bytes go to a
    temporary name first; object stores show a file only once it is complete.
    """
    sent = hashlib.sha256()
    in_folder = isinstance(files, fs.LocalFileSystem)
    target = f"{path}.{uuid.uuid4().hex}.part" if in_folder else path
    if in_folder:
        files.create_dir(path.rpartition("/")[0] or ".")
    with files.open_output_stream(target) as out:
        for chunk in chunks:
            sent.update(chunk)
            out.write(chunk)
    if in_folder:
        files.move(target, path)
    landed, size = hashlib.sha256(), 0
    with files.open_input_stream(path) as back:
        while chunk := back.read(CHUNK):
            landed.update(chunk)
            size += len(chunk)
    if landed.digest() != sent.digest():
        raise OSError(f"{path} does not hold the bytes that were written")
    return size, landed.hexdigest()
