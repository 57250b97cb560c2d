"""Small helpers shared by the other column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(38,2)"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in `value` with the literal `default`. Empty strings are preserved."""
    return F.coalesce(value, F.lit(default))


def once(value: Column) -> Column:
    """Wrap `value` in a generator so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it, but never a generator's output.
    """
    return F.explode(F.array(value))


def element(values: ColumnOrName, index: int | Column) -> Column:
    """Return the array element at a Python-style index (0 is first, -1 is last), or null if out of bounds."""
    index = F.lit(index)
    return F.try_element_at(values, F.when(index >= 0, index + 1).otherwise(index))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts as exact decimals, returning 0 if there are none."""
    return F.coalesce(
        F.sum(as_column(amount).cast(MONEY_TOTAL_TYPE)), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )
