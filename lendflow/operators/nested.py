"""Picking fields of nested columns by path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column


def path_columns(base: Column, mapping: Mapping[str, str]) -> list[Column]:
    """Columns named by ``mapping``'s keys, each the dotted path of its value inside ``base``."""
    cols = []
    for name, path in mapping.items():
        c = base
        for part in path.split("."):
            c = c[part]
        cols.append(c.alias(name))
    return cols
