"""String templates rendered from column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column, or_default


def render(template: str, repeat_count: int = 1, /, **values: ColumnOrName) -> Column:
    """Fill the `{name}` placeholders in `template` from columns and repeat the result `repeat_count` times.

    Values are inserted literally, without recursive expansion, and nulls render as empty strings. Raises
    ValueError if a placeholder has a format spec (such as `{n:03d}`), a conversion or no matching value.
    """
    parts = [F.lit("")]
    for text, name, spec, conversion in Formatter().parse(template):
        if spec or conversion or name not in (None, *values):
            raise ValueError(
                f"the fields of {template!r} must be plain names out of {sorted(values)}"
            )
        parts.append(F.lit(text))
        if name is not None:
            parts.append(or_default(as_column(values[name]).cast("string"), ""))
    return (
        F.concat(*parts)
        if repeat_count == 1
        else F.repeat(F.concat(*parts), repeat_count)
    )


def requirement_texts(pins: ColumnOrName) -> Column:
    """Format each non-null pinned package in an array as `name==version`, preserving order."""
    return F.transform(
        F.array_compact(pins),
        lambda pin: render(
            "{name}=={version}", name=pin["name"], version=pin["version"]
        ),
    )
