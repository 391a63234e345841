"""Deduplicate and transform broker records, and decode and validate discovery events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from snowtrawl.functions.columns import exprs, quoted
from snowtrawl.functions.json import has_json_value, json_fields, with_parsed_json
from snowtrawl.sources.topics import DISCOVERY_TOPIC, filter_by_topics

RECORD_KEY = ("topic", "partition_nr", "record_offset")
ARRIVAL_ORDER = ("record_ts", "partition_nr", "record_offset")

_EVENT_IDENTITY_FIELDS = {"id": "bigint", "access_hash": "bigint", "username": "string"}
_EVENT_METRIC_FIELDS = {
    "distance_from_core": "int",
    "nr_forwarding_channels": "int",
    "nr_recommending_channels": "int",
    "nr_linking_channels": "int",
}


def deduplicate_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate by topic, partition and offset. If ``columns`` are given, only they and the key are shuffled."""
    if columns:
        records = records.select(*RECORD_KEY, *exprs(*columns))
    return records.dropDuplicates(list(RECORD_KEY))


def _parse_events(records: DataFrame) -> DataFrame:
    parsed = with_parsed_json(filter_by_topics(records, DISCOVERY_TOPIC))
    return parsed.select(
        "*", *json_fields(**_EVENT_IDENTITY_FIELDS, **_EVENT_METRIC_FIELDS)
    )


def decode_events_strict(records: DataFrame) -> DataFrame:
    """Decode discovery events, rejecting those that are malformed or have a known field of the wrong type.

    Accepted events get typed columns, with 0 for a missing distance or counter.
    """
    has_type_mismatch = reduce(
        or_,
        (
            has_json_value(name) & expr(f"{name} IS NULL")
            for name in (*_EVENT_IDENTITY_FIELDS, *_EVENT_METRIC_FIELDS)
        ),
    )
    reject_reason = when(expr("document IS NULL"), "malformed").when(
        has_type_mismatch, "bad_type"
    )
    return (
        _parse_events(records)
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            *records.columns,
            "reject_reason",
            *(
                f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in _EVENT_IDENTITY_FIELDS
            ),
            *(
                f"if(reject_reason IS NULL, nvl({name}, 0), NULL) AS {name}"
                for name in _EVENT_METRIC_FIELDS
            ),
        )
    )


def decode_events_lenient(records: DataFrame) -> DataFrame:
    """Decode discovery events, requiring only an id, which is enough to profile a channel."""
    reject_reason = (
        "CASE WHEN document IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id' END"
    )
    return _parse_events(records).selectExpr(
        "* EXCEPT (document)", f"{reject_reason} AS reject_reason"
    )


def aggregate_events_by_id(events: DataFrame) -> DataFrame:
    """Aggregate accepted events into one ``event`` struct per channel ``id``."""
    # A broker event without a distance denotes a core channel. Events emitted by the crawl itself have no
    # timestamp, and lack a distance only if their source channel has none.
    summary_expr = """struct(max(record_ts) AS announced_at,
                        min(coalesce(distance_from_core, nvl2(record_ts, 0, NULL))) AS distance,
                        min(access_hash) AS access_hash) AS event"""
    return events.filter("reject_reason IS NULL").groupBy("id").agg(expr(summary_expr))


def aggregate_events_by_username(records: DataFrame) -> DataFrame:
    """Aggregate events without an id by lowercase username, keeping the latest timestamp and minimum distance."""
    events_without_id = _parse_events(records).filter(
        col("username").isNotNull() & ~has_json_value("id")
    )
    return events_without_id.groupBy(expr("lower(username) AS announced_name")).agg(
        *exprs(
            "max(record_ts) AS announced_at",
            "min(coalesce(distance_from_core, 0)) AS distance",
        )
    )


Transform = Callable[[Column], Column]


def wrap_in_struct(field: str) -> Transform:
    """Return a transform that wraps the value in a single-field struct."""
    return lambda value: struct(value.alias(field))


def insert_record_time(field: str) -> Transform:
    """Return a transform that adds the record's timestamp as a field."""
    return lambda value: value.withField(quoted(field), col("record_ts"))


def insert_constant(field: str, constant: object) -> Transform:
    """Return a transform that adds a constant field."""
    return lambda value: value.withField(quoted(field), lit(constant))


def drop_field(field: str) -> Transform:
    """Return a transform that removes a field from the value."""
    return lambda value: value.dropFields(quoted(field))


def reshape(value: Column, transforms: Sequence[Transform]) -> Column:
    """Apply transforms to a record's value, in order."""
    return reduce(lambda acc, transform: transform(acc), transforms, value)
