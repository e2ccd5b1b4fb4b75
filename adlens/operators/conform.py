"""Give rows a declared layout: column order and types, matched by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Select ``fields`` (name, type) in order, matching input columns by name.

    A column of the right type is kept as it is; another type is converted
    with ``try_cast`` (unreadable values become NULL); a missing column becomes
    a typed NULL.  Extra input columns are dropped.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for name, typ in fields:
        if name not in present:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif present[name] == typ:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(typ).alias(name))
    return df.select(*cols)


def split_required(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows with every required column non-NULL, and the rest."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, lower-case name, Spark type name) of each column."""
    return [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
