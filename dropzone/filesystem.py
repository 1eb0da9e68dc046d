"""Filesystem access used inside Spark tasks: resolving URIs, streaming reads, hashing.

Listing, hashing and moving happen on executors through ``pyarrow.fs``, which
speaks to local disk and, where ``libhdfs`` is installed, HDFS. Every helper
here works on one file or one directory at a time; Spark distributes the
calls across tasks.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyarrow import fs as pafs

CHUNK_BYTES = 8 * 1024 * 1024
URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and filesystem-local path for a URI or a plain local path."""
    parts = URI.fullmatch(uri)
    if parts is None:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    scheme, authority, path = parts.groups()
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    # Only scheme and authority are parsed, so that '%41', '#' or '?' in a file name stay as they are.
    filesystem, root = pafs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return filesystem, root.rstrip("/") + path


def child(directory: str, name: str) -> str:
    """Directory joined with one name by exactly one '/'."""
    return directory.rstrip("/") + "/" + name


def parent(path: str) -> str:
    """Directory part of a path or URI."""
    return path.rsplit("/", 1)[0]


def md5_of(filesystem: pafs.FileSystem, path: str) -> str:
    """Lowercase hex MD5 of a file's stored bytes, read in bounded chunks.

    Compression is never undone: a '.gz' file is hashed as stored.
    """
    digest = hashlib.md5()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while True:
            chunk = stream.read(CHUNK_BYTES)
            if not chunk:
                break
            digest.update(chunk)
    return digest.hexdigest()


def copy_with_md5(
    src_fs: pafs.FileSystem, src: str, dst_fs: pafs.FileSystem, dst: str
) -> tuple[str, int]:
    """Copy bytes from ``src`` to ``dst`` in chunks; return the MD5 and length copied."""
    digest = hashlib.md5()
    total = 0
    with src_fs.open_input_stream(src, compression=None) as reader:
        with dst_fs.open_output_stream(dst, compression=None) as writer:
            while True:
                chunk = reader.read(CHUNK_BYTES)
                if not chunk:
                    break
                digest.update(chunk)
                writer.write(chunk)
                total += len(chunk)
    return digest.hexdigest(), total


def exists(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def ensure_dir(uri: str) -> None:
    filesystem, path = resolve(uri)
    filesystem.create_dir(path, recursive=True)


def write_text(uri: str, text: str) -> None:
    """Write a small text file (markers and headers), which appears whole or not at all; fails if it exists."""
    filesystem, path = resolve(uri)
    if exists(filesystem, path):
        raise FileExistsError(uri)
    folder, name = path.rsplit("/", 1)
    temp = f"{folder}/.{name}.writing"
    with filesystem.open_output_stream(temp, compression=None) as out:
        out.write(text.encode("utf-8"))
    filesystem.move(temp, path)


def read_text(uri: str) -> str:
    """Text of a small file that :func:`write_text` wrote."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path, compression=None) as source:
        return source.read().decode("utf-8")


def path_exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return exists(filesystem, path)


def is_file(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type == pafs.FileType.File


def list_names(uri: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly in a small directory, such as a run folder."""
    filesystem, path = resolve(uri)
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
    return [(i.base_name, i.type == pafs.FileType.Directory) for i in infos]


def has_visible_files(uri: str) -> bool:
    """True when a directory holds a file whose name starts with neither '.' nor '_'."""
    return any(
        not is_dir and not name.startswith((".", "_")) for name, is_dir in list_names(uri)
    )
