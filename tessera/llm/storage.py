"""Intermediate tables of the corpus operators, and their helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import saved, scratch

__all__ = ["saved", "scratch", "set_apart"]


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but ``used`` under a name of its own, so that no helper column can
    clash with it, and the columns that give all of them back under their old names."""
    own = {u.lower(): u for u in used}
    names = [own.get(c.lower(), f"input_{i}") for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]
