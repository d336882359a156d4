"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/x as well as file:///x.
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def create(folder: str, ending: str) -> tuple[str, object]:
    """A new file's path and its output stream. Every attempt of a task has
    names of its own, so only files that a finished attempt reports count."""
    system, inner = _at(folder)
    system.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{inner}/{name}", compression=None)


def open_file(path: str):
    system, inner = _at(path)
    return system.open_input_file(inner)
