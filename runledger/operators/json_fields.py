"""Strict parsing of JSON text into typed columns."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, once

# Accept only standard JSON, with no limit on nesting depth or number length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


@dataclass(frozen=True)
class JsonField:
    """A dotted, case-sensitive JSON path and its expected type; `present` only checks that the field exists."""

    path: str
    type: Literal["string", "int", "bigint", "present"]

    def read(self, document: Column) -> Column:
        def extract_as(target_type: str) -> Column:
            return F.try_variant_get(document, f"$[0].{self.path}", target_type)

        if self.type == "present":
            return extract_as("variant").isNotNull()
        if self.type == "string":
            # Spark casts any JSON value to string, but only a JSON string to binary.
            return extract_as("binary").cast("string")
        return F.when(
            F.schema_of_variant(extract_as("variant")) == "BIGINT",
            extract_as(self.type),
        )


def flatten_json(
    df: DataFrame, json_col: ColumnOrName, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add one column per field to a batch or streaming DataFrame. Values of the wrong type are null, never coerced.

    Malformed JSON is treated as having no fields. Unrequested fields are ignored and duplicate keys resolve to the
    last value, regardless of session settings. Spark's parsers ignore trailing content after the first value, so
    the text is wrapped in an array whose second element must be a random sentinel.
    """
    sentinel = f"end{secrets.token_hex(8)}"
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',{{"{sentinel}":true}}]'))
    is_valid = F.try_variant_get("_parsed", f"$[1].{sentinel}", "boolean")
    paths = [field.path.split(".") for field in fields.values()]
    document = F.when(is_valid, F.col("_parsed")).when(
        F.isnull("_parsed"), _parse_selected_paths(paths, wrapped_json, sentinel)
    )
    values = F.struct(
        *(field.read(F.col("_document")).alias(name) for name, field in fields.items())
    )
    parsed_df = df.withColumn(
        "_parsed", once(F.try_parse_json(wrapped_json))
    ).withColumn("_document", document)
    return parsed_df.withColumn("_fields", once(values)).select(
        *df.columns, "_fields.*"
    )


def _parse_selected_paths(
    paths: Sequence[Sequence[str]], wrapped_json: Column, sentinel: str
) -> Column:
    """Slower fallback for valid JSON that a variant cannot represent: validate all of it, but keep only `paths`."""
    is_valid = F.get(
        F.from_json(
            wrapped_json, f"array<struct<{sentinel}: boolean>>", _STRICT_JSON_OPTIONS
        ),
        1,
    )[sentinel]
    selected = F.from_json(
        wrapped_json, f"array<{_schema_for_paths(paths)}>", _STRICT_JSON_OPTIONS
    )
    return F.when(
        is_valid, F.try_parse_json(F.to_json(selected, {"ignoreNullFields": "true"}))
    )


def _schema_for_paths(paths: Sequence[Sequence[str]]) -> str:
    if not all(paths):
        return "variant"
    names = dict.fromkeys(path[0] for path in paths)
    fields = (
        f"`{name}`: {_schema_for_paths([path[1:] for path in paths if path[0] == name])}"
        for name in names
    )
    return f"struct<{', '.join(fields)}>"
