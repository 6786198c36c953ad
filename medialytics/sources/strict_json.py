"""Strict JSON parsing.

``from_json`` ignores trailing text and coerces numbers to strings. Neither is acceptable for external
messages, so they are parsed as a variant and cast to a declared schema that preserves JSON types.

The variant parser also rejects some valid JSON: duplicate keys, and very large or deeply nested values. Only
the inputs it rejects are parsed again, by a fallback parser that skips fields outside the schema. For
duplicate keys, the last value is used.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import holds, pushdown_barrier

# Intermediate cast for each JSON type. Any value casts to string, but only JSON strings cast to binary.
_INTERMEDIATE_TYPES = {"string": "binary", "integer": "variant", "number": "variant"}

# Options that restrict ``from_json`` to standard JSON and lift its size and depth limits.
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1))
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
# Group 1 captures any string except a long field name. Groups 2 and 3 capture the quotes of a long field name.
_STRING_PATTERN = rf'("(?:[^"\\]|\\.){{0,999}}+"|"{_STRING_BODY_PATTERN}"(?!\s*+:))|("){_STRING_BODY_PATTERN}(")'
_MAX_FIELD_NAME_LENGTH = 50_000


def parse_standard_json(text: Column, schema: str, **options: str) -> Column:
    """Parse with ``from_json``, disabling its non-standard extensions and its limits.

    No option lifts the field name length limit, so long names are replaced with empty strings.
    """
    sanitized = F.when(
        F.octet_length(text) > _MAX_FIELD_NAME_LENGTH,
        F.regexp_replace(text, _STRING_PATTERN, "$1$2$3"),
    )
    return F.from_json(
        sanitized.otherwise(text), schema, _STANDARD_JSON_OPTIONS | options
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Only a single value is valid both as an object's field value and as the contents of an array.
    """
    sentinel = F.xxhash64(text)
    parts = [
        '{"named":',
        text,
        ',"listed":[',
        text,
        '],"seal":',
        sentinel.cast("string"),
        "}",
    ]
    return holds(
        parse_standard_json(F.concat(*map(F.lit, parts)), "seal bigint")["seal"]
        == sentinel
    )


def with_json_fields(
    df: DataFrame, text: Column, schema: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add the columns in ``schema`` and an ``is_object`` flag that is true if ``text`` is exactly one JSON object.

    ``schema`` maps each column to its dotted path and JSON type: ``string``, ``integer`` or ``number``.
    Missing values and type mismatches become null.
    """
    intermediate_types = {
        path: _INTERMEDIATE_TYPES[json_type] for path, json_type in schema.values()
    }
    element_type = _build_struct_ddl(intermediate_types | {"_seal": "bigint"})
    parsed_pair = F.try_variant_get(
        _parse_with_sentinel(text, F.col("_seal")), "$", f"array<{element_type}>"
    )
    sentinel_matches = F.get("_pair", 1)["_seal"] == F.col("_seal")
    fallback_schema = _build_struct_ddl(
        {path: "variant" for path, _ in schema.values()}
    )
    fallback = F.when(
        text.rlike(r"\A\s*\{") & is_json(text),
        parse_standard_json(text, fallback_schema),
    ).try_cast(_build_struct_ddl(intermediate_types))
    fields = [
        _cast_json_value(F.col(f"_document.{path}"), json_type).alias(name)
        for name, (path, json_type) in schema.items()
    ]
    return (
        df.withColumn("_seal", F.xxhash64(text))
        .withColumn("_pair", pushdown_barrier(parsed_pair))
        .withColumn(
            "_document",
            F.when(sentinel_matches, F.get("_pair", 0).dropFields("_seal")).otherwise(
                fallback
            ),
        )
        .withColumn(
            "_fields",
            pushdown_barrier(
                F.struct(F.col("_document").isNotNull().alias("is_object"), *fields)
            ),
        )
        .select(*df.columns, "_fields.*")
    )


def _parse_with_sentinel(text: Column, sentinel: Column) -> Column:
    """Parse ``text`` inside an array, followed by its own hash as a sentinel.

    The parser normally stops after the first value. The array forces it to continue, and the sentinel
    is the second element only if there is no trailing content after that value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
        )
    )


def _build_struct_ddl(types_by_path: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of dotted paths to types."""
    fields = []
    for name, paths in groupby(
        sorted(types_by_path), key=lambda path: path.partition(".")[0]
    ):
        field_type = types_by_path.get(name) or _build_struct_ddl(
            {path.partition(".")[2]: types_by_path[path] for path in paths}
        )
        fields.append(f"`{name}`: {field_type}")
    return f"struct<{', '.join(fields)}>"


def _cast_json_value(value: Column, json_type: str) -> Column:
    if json_type == "string":
        return value.cast("string")
    if json_type == "integer":
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
