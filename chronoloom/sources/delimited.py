"""Validate and parse pipe-delimited landing lines. Fields are not quoted or trimmed, and an empty field is null.

Spark's CSV reader and casts are too lenient (they accept `2025-1-5` and ` true`), so each field is first checked
against the exact format of its type.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from chronoloom.functions import pushdown_barrier, nested_literal
from chronoloom.functions.logic import decode, holds
from chronoloom.functions.text import is_full_match
from chronoloom.sources.schemas import (
    BIGINT,
    DATE,
    BOOLEAN,
    LANDING_LINES_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    optional,
    required,
)

LOADED = "loaded"
VALIDATED_LINES_SCHEMA = StructType(
    [*LANDING_LINES_SCHEMA, required("verdict", STRING), optional("bad_column", STRING)]
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    BIGINT: "[0-9]{1,18}",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    BOOLEAN: "true|false",
}


def validate_lines(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Validate each line against the schema of its `target_table`, adding `verdict` and the first `bad_column`.

    `verdict` is, in order of precedence, 'unknown_table', 'field_count', 'required', 'bad_value' or 'loaded'.
    The schemas are embedded as a single literal, so the generated code does not grow with the number of tables.
    """
    fields_by_table = nested_literal(
        {name: schema.jsonValue()["fields"] for name, schema in schemas.items()},
        "map<string, array<struct<name: string, type: string, nullable: boolean>>>",
    )
    data_types = dict.fromkeys(
        field.dataType
        for schema in schemas.values()
        for field in schema
        if field.dataType != STRING
    )

    def is_missing(field: Column, text: Column) -> Column:
        return (text == "") & ~field["nullable"]

    def is_malformed(field: Column, text: Column) -> Column:
        return (text != "") & decode(
            field["type"],
            {
                dtype.jsonValue(): parse_strict(text, dtype).isNull()
                for dtype in data_types
            },
        )

    field_count_matches = holds(F.array_size("_fields") == F.array_size("_layout"))
    validation_status = (
        F.when(F.col("_layout").isNull(), "unknown_table")
        .when(~field_count_matches, "field_count")
        .when(F.col("_missing").isNotNull(), "required")
        .when(F.col("_malformed").isNotNull(), "bad_value")
        .otherwise(LOADED)
    )
    return (
        _split(lines)
        .withColumn("_layout", F.try_element_at(fields_by_table, "target_table"))
        .withColumns(
            {
                "_missing": _find_first_invalid_column(is_missing),
                "_malformed": _find_first_invalid_column(is_malformed),
            }
        )
        .withColumns(
            {
                "verdict": validation_status,
                "bad_column": F.when(
                    field_count_matches, F.coalesce("_missing", "_malformed")
                ),
            }
        )
        .select(*lines.columns, "verdict", "bad_column")
    )


def is_accepted() -> Column:
    return F.col("verdict") == LOADED


def parse_lines(lines: DataFrame, schema: StructType, *extra_columns: str) -> DataFrame:
    """Parse accepted lines into the columns of `schema`, followed by `extra_columns` from the input."""
    raw_values = (F.get("_fields", index) for index in range(len(schema)))
    typed_values = (
        F.when(text != "", text).try_cast(field.dataType).alias(field.name)
        for text, field in zip(raw_values, schema)
    )
    return _split(lines).select(*typed_values, *extra_columns)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null unless it matches that type's exact format."""
    return F.when(
        is_full_match(text, _TYPE_PATTERNS.get(data_type, r"\S+")),
        text.try_cast(data_type),
    )


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", pushdown_barrier(F.split("line_text", r"\|")))


def _find_first_invalid_column(
    is_invalid: Callable[[Column, Column], Column],
) -> Column:
    invalid_fields = F.filter(
        "_layout", lambda field, index: is_invalid(field, F.get("_fields", index))
    )
    return F.get(invalid_fields, 0)["name"]
