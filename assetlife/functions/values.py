"""Column reference helpers and the shared definition of a missing numeric value."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and leading digits."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name. ``F.col`` would parse a dot as a nested field."""
    return expr(quoted(name))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def finite_or_null_sql(value: str) -> str:
    """Return ``finite_or_null`` as a SQL string, which is much faster to build for wide tables."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def reading_sql(name: str) -> str:
    """Return ``reading`` as a SQL string."""
    return finite_or_null_sql(f"double({quoted(name)})")


def reading(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN and infinity with null."""
    return expr(reading_sql(name))


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from a nested list of any length, parsed once at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def explode_entries(entries: Iterable[Sequence], schema: str) -> Column:
    """Explode each entry of columns or literals into a row with a ``schema`` such as ``a int``."""
    row_type = f"struct<{schema}>"
    structs = [struct(*map(lit, entry)).cast(row_type) for entry in entries]
    return inline(array(*structs).cast(f"array<{row_type}>"))


def sort_key(*names: str) -> Column:
    """Build a struct that sorts by the named columns in ascending order, nulls last."""
    fields = [
        f"{name} IS NULL AS missing_{index}, {name} AS value_{index}"
        for index, name in enumerate(map(quoted, names))
    ]
    return expr(f"struct({', '.join(fields)})")
