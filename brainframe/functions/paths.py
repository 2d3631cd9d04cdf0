"""Column expressions that take file paths apart.

All parsing works on the path text alone, so a dotted folder name never changes a
file's extension and the folder layout ``<root>/<subject>/<series>/<file>`` is read
the same way for raw and converted trees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brainframe.functions.columns import col_


def segments(path) -> Column:
    """The path split at every '/', empty pieces kept."""
    return F.split(col_(path), "/", -1)


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def parent_segment(path, up: int) -> Column:
    """The folder ``up`` levels above the file (1 is the file's own folder)."""
    return F.try_element_at(segments(path), F.lit(-1 - up))


def file_extension(name) -> Column:
    """Text after the last '.' of a file name, '' when it has none."""
    return F.regexp_extract(col_(name), r"\.([^.]*)$", 1)


def file_stem(name) -> Column:
    """A file name up to its first '.', the whole name when it has none."""
    return F.regexp_extract(col_(name), r"^([^.]*)", 1)


def under(path, root: str) -> Column:
    """The path lies below ``root`` (a folder, given without trailing slash)."""
    return col_(path).startswith(root.rstrip("/") + "/")


def relative_parts(path, root: str) -> Column:
    """Segments of the path below ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.split(F.substring(col_(path), len(prefix) + 1, 1 << 30), "/", -1)
