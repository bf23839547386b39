"""Path columns of the delivery tree: a sample's files sit in a folder named after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered expression files carry this suffix; anything else (notes, logs) is ignored.
SAMPLE_FILE_SUFFIX = ".tsv"


def sample_path(folder: str | Column = "folder", file_name: str | Column = "file_name") -> Column:
    """``folder/file_name``, the file's path relative to the delivery root."""
    return F.concat_ws("/", F.col(folder) if isinstance(folder, str) else folder,
                       F.col(file_name) if isinstance(file_name, str) else file_name)


def sample_id_of(folder: str | Column = "folder") -> Column:
    """The last ``/`` component of the folder, taken literally (spaces and plus signs kept)."""
    c = F.col(folder) if isinstance(folder, str) else folder
    return F.element_at(F.split(c, "/"), -1)


def folder_depth(folder: str | Column = "folder") -> Column:
    """Number of ``/`` components of the folder."""
    c = F.col(folder) if isinstance(folder, str) else folder
    return F.size(F.split(c, "/")).cast("int")


def is_sample_file(file_name: str | Column = "file_name") -> Column:
    """True for expression files: the name ends in ``.tsv`` (case-sensitive)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(SAMPLE_FILE_SUFFIX)
