"""Read and write plain binary files from tasks, in a folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    if re.match(r"file:/+", uri):
        uri = re.sub(r"^file:/+", "/", uri)
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri.rstrip("/")
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def own_name(name: str) -> str:
    """``name`` with a mark that no other attempt of the task uses.

    A repeated task may see its rows in another order and cut its files elsewhere, so
    files of different attempts must not mix.  Readers take the names that the finished
    tasks list, and never look into the folder for more.
    """
    stem, dot, ending = name.partition(".")
    return f"{stem}-{uuid.uuid4().hex[:12]}{dot}{ending}"


def write_file(folder: str, name: str, parts: list[bytes]) -> None:
    """Write a new file, under a name from :func:`own_name`."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:  # the parts are as they should be
        for part in parts:
            out.write(part)


def read_file(folder: str, name: str) -> memoryview:
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return memoryview(file.read())
