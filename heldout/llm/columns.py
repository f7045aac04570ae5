"""Names for helper columns in tables that may hold any column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``table``."""
    taken = {column.lower() for column in table.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out
