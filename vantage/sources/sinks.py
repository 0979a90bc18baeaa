"""Writing results durably without ever overwriting an input."""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return posixpath.normpath(parsed.path or path)
    return f"{parsed.scheme}://{parsed.netloc}{posixpath.normpath(parsed.path)}"


def _overlaps(a: str, b: str) -> bool:
    return a == b or a.startswith(b.rstrip("/") + "/") or b.startswith(a.rstrip("/") + "/")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet to ``path`` and returns the path.

    Refuses a target that holds, or lies inside, any file ``df`` reads:
    overwriting a path while reading it would destroy the input.
    """
    target = _normalise(path)
    for source in df.inputFiles():
        if _overlaps(_normalise(source), target):
            raise ValueError(f"refusing to write {path}: the query reads {source}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
