"""Tag names as column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: Column | str) -> Column:
    """Replace every '.' with '_' so a tag name can be a column name; NULL stays NULL."""
    return F.translate(F.col(name) if isinstance(name, str) else name, ".", "_")


def clean_text(name: str) -> str:
    """Driver-side twin of :func:`clean_name` for the (small) allow-list."""
    return name.replace(".", "_")


class NameCollisionError(ValueError):
    """Two distinct tag names would share one feature column."""


def check_distinct_columns(names: Iterable[str]) -> list[str]:
    """Return the clean column names, refusing names that collide ignoring case."""
    seen: dict[str, str] = {}
    out = []
    for name in names:
        col = clean_text(name)
        key = col.lower()
        if key in seen and seen[key] != name:
            raise NameCollisionError(f"tag names {seen[key]!r} and {name!r} share column {col!r}")
        seen[key] = name
        out.append(col)
    return out
