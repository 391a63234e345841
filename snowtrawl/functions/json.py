"""Strict parsing and exact serialisation of schemaless JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_json

LAKE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
EVENT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# Spark builds variants recursively, which crashes the executor at around 1000 levels of nesting.
MAX_DEPTH = 512
# Maximum nesting depth accepted by Spark's non-recursive streaming JSON reader.
_READER_MAX_DEPTH = 1000

# Maps each column type to the SQL predicate that a value's JSON type must satisfy.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    "array": "= 'ARRAY'",
    "map": "= 'OBJECT'",
    "struct": "= 'OBJECT'",
}


def depth_bound(text: str) -> str:
    """Return SQL that counts the opening brackets in a string, an upper bound on its JSON nesting depth."""
    return f"(octet_length({text}) - octet_length(replace(replace({text}, '{{'), '[')))"


def with_parsed_json(
    df: DataFrame, text: str = "payload", output_col: str = "document"
) -> DataFrame:
    """Add a variant column that is null unless the text is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array whose second element, the text's own hash, is a sentinel reached only if there is none.
    Exploding a single-element array prevents downstream filters from each re-parsing the text.

    Text nested deeper than ``MAX_DEPTH`` counts as malformed, as RFC 8259 allows. To check this safely,
    text with many brackets is first padded up to the streaming reader's depth limit and scanned by it.
    """
    padded = f"concat(repeat('[', {_READER_MAX_DEPTH - MAX_DEPTH}), {text}, repeat(']', {_READER_MAX_DEPTH - MAX_DEPTH}))"
    within_max_depth = f"""octet_length({text}) <= {MAX_DEPTH} OR {depth_bound(text)} <= {MAX_DEPTH}
                     OR json_array_length({padded}) IS NOT NULL"""
    wrapped = f"if({within_max_depth}, try_parse_json(concat('[', {text}, ',', string(xxhash64({text})), ']')), NULL)"
    sentinel_matches = f"try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64({text})"
    document = rf"if({sentinel_matches} AND {text} RLIKE r'^\s*\{{', variant_get(_wrapped, '$[0]'), NULL)"
    return (
        df.selectExpr("*", f"explode(array({wrapped})) AS _wrapped")
        .selectExpr("*", f"explode(array({document})) AS {output_col}")
        .drop("_wrapped")
    )


def json_type(document: str, path: str = "$") -> str:
    """Return SQL for the type of the value at a JSON path: OBJECT, ARRAY, or Spark's scalar type name.

    Container contents are not inspected, as inferring their full schema would cost time and stack space.
    """
    return f"""CASE WHEN try_variant_get({document}, '{path}', 'struct<>') IS NOT NULL THEN 'OBJECT'
                    WHEN try_variant_get({document}, '{path}', 'array<variant>') IS NOT NULL THEN 'ARRAY'
                    ELSE schema_of_variant(try_variant_get({document}, '{path}')) END"""


def json_field(path: str, data_type: str, document: str = "document") -> Column:
    """Extract the value at a dotted path, or null if it is missing or its JSON type does not match ``data_type``.

    Scalars are not coerced: "7" and 7.5 are not integers, and 7 is not a string. Timestamps are parsed
    from ISO strings, and the contents of an array, map or struct are cast. An empty path refers to the
    document root.
    """
    json_path = f"$.{path}" if path else "$"
    variant_args = f"{document}, '{json_path}'"
    if data_type == "timestamp":
        type_matches = (
            rf"try_variant_get({variant_args}, 'string') RLIKE r'^\d{{4}}-\d\d-\d\d'"
        )
    else:
        type_matches = f"{json_type(document, json_path)} {_TYPE_PREDICATES[data_type.partition('<')[0]]}"
    return expr(
        f"if({type_matches}, try_variant_get({variant_args}, '{data_type}'), NULL)"
    )


def json_fields(document: str = "document", /, **kinds: str) -> list[Column]:
    """Extract several top-level fields, each aliased to its field name."""
    return [
        json_field(name, data_type, document).alias(name)
        for name, data_type in kinds.items()
    ]


def has_json_value(path: str, document: str = "document") -> Column:
    """Check whether the path has a non-null value."""
    return expr(f"try_variant_get({document}, '$.{path}', 'string') IS NOT NULL")


def json_field_names(document: str) -> Column:
    """Return an object's distinct field names in code point order."""
    return expr(f"sort_array(map_keys(CAST({document} AS map<string, variant>)))")


def to_lake_json(record: Column) -> Column:
    """Serialise a record to lake JSON: nulls kept at every depth, UTC timestamps with second precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": LAKE_TIMESTAMP_FORMAT,
    }
    return to_json(record, options)


def to_event_json(record: Column) -> Column:
    """Serialise a record to event JSON: nulls omitted, UTC timestamps with microsecond precision."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": EVENT_TIMESTAMP_FORMAT,
    }
    return to_json(record, options)
