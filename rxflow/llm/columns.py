"""Adding result columns to a table whose own columns may have any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_fields(rows: DataFrame, value: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct; they replace columns of the same name."""
    taken = {f.lower() for f in fields}
    kept = [c for c in rows.columns if c.lower() not in taken]
    name = "_fields_" + "_".join(fields)
    return rows.select(*map(quoted, kept), value.alias(name)).select(
        *map(quoted, kept), *[F.col(name)[f].alias(f) for f in fields]
    )
