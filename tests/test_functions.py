from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql.functions import lit, struct
from snowtrawl.functions.columns import flatten
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.functions.json import json_field, to_lake_json, with_parsed_json
from snowtrawl.functions.text import extract_linked_usernames, char_ngrams, tokenize
from snowtrawl.functions.time import plus_months, whole_months_between
from snowtrawl.tables import FRONTIER
from tests.support import at, channel, make_df, collect_tuples, values


def evaluate_column(spark, column, texts):
    df = make_df(spark, "place int, text string", list(enumerate(texts)))
    return [value for _, value in collect_tuples(df.select("place", column))]


def test_linked_usernames_are_distinct_lowercase_and_match_on_ascii_boundaries(spark):
    cases = {
        "see https://MSG.example/Some_Name/12 and msg.example/s/some_name": [
            "some_name"
        ],
        "msg.example/joinchat/AbCdEf msg.example/abc msg.example/1abcd": [],
        "xmsg.example/look msgxexample/alike": [],
        "émsg.example/accenté": ["accent"],
        "msg.example/" + "a" * 33: [],
    }
    assert evaluate_column(spark, extract_linked_usernames("text"), cases) == list(
        cases.values()
    )


def test_link_host_is_configurable(spark):
    assert evaluate_column(
        spark, extract_linked_usernames("text", "A.b"), ["a.b/name axb/other"]
    ) == [["name"]]


def test_tokenize_preserves_accents_and_non_latin_scripts(spark):
    assert evaluate_column(
        spark, tokenize("text"), ["Été, ΕΚΛΟΓΉ_24 😀さろ", None]
    ) == [["été", "εκλογή", "24", "さろ"], []]


def test_char_ngrams_overlap_and_span_line_breaks(spark):
    assert evaluate_column(spark, char_ngrams("text", 2), ["ab\nc", "a"]) == [
        ["ab", "b\n", "\nc"],
        [],
    ]


def test_json_parsing_accepts_only_a_single_complete_object(spark):
    valid_payloads = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}']
    # These payloads are intentionally invalid.
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    parsed_df = with_parsed_json(
        make_df(
            spark,
            "payload string",
            [(text,) for text in valid_payloads + invalid_payloads],
        )
    )
    assert values(parsed_df.filter("document IS NOT NULL"), "payload") == sorted(
        valid_payloads
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("int", {"7": 7}),
        ("bigint", {"7": 7, "9223372036854775807": 2**63 - 1}),
        ("double", {"7": 7.0, "7.0": 7.0, "9223372036854775807": 2.0**63}),
        ("boolean", {"true": True}),
        (
            "string",
            {'"7"': "7", '"2024-01-01T03:00:00+02:00"': "2024-01-01T03:00:00+02:00"},
        ),
        ("timestamp", {'"2024-01-01T03:00:00+02:00"': at("2024-01-01 01:00")}),
    ],
)
def test_json_fields_are_never_coerced(spark, kind, expected):
    texts = [
        "7",
        "7.0",
        '"7"',
        "true",
        "null",
        "[7]",
        "9223372036854775807",
        '"2024-01-01T03:00:00+02:00"',
    ]
    actual = evaluate_column(spark, json_field("", kind, "parse_json(text)"), texts)
    assert {
        text: value for text, value in zip(texts, actual) if value is not None
    } == expected


def test_lake_json_preserves_nulls_and_truncates_fractional_seconds(spark):
    df = make_df(
        spark, "t timestamp, s struct<n: bigint>", [(at("2024-01-01 01:02:03.999"), {})]
    )
    (text,) = values(df.select(to_lake_json(struct("*")).alias("text")), "text")
    assert json.loads(text) == {"t": "2024-01-01T01:02:03Z", "s": {"n": None}}


def test_month_arithmetic_is_relative_to_start_and_clamps_to_month_end(spark):
    start = "TIMESTAMP '2024-01-31 10:00:00'"
    boundaries = evaluate_column(spark, plus_months(start, "place"), ["", "", ""])
    assert boundaries == [
        at("2024-01-31 10:00"),
        at("2024-02-29 10:00"),
        at("2024-03-31 10:00"),
    ]
    end_times = [
        "2024-02-29 09:59:59",
        "2024-02-29 10:00:00",
        "2024-03-30 10:00:00",
        "2024-01-01",
    ]
    assert evaluate_column(
        spark, whole_months_between(start, "timestamp(text)"), end_times
    ) == [0, 1, 1, -1]


def test_uuids_are_valid_deterministic_and_distinct_for_similar_inputs(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), (None, ""), ("", None), ("-", "")],
    )
    first_run, second_run = (
        values(df.withColumn("id", stable_uuid("test", "a", "b")), "id")
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(set(first_run)) == 5
    assert {uuid.UUID(value).version for value in first_run} == {3}


def test_flatten_joins_field_paths_and_rejects_name_collisions(spark):
    nested_df = make_df(
        spark, "a struct<b: struct<c: int>, d: array<int>>", [({"b": None, "d": [1]},)]
    )
    assert flatten(nested_df).columns == ["a_b_c", "a_d"]
    with pytest.raises(ValueError, match="a_d"):
        flatten(nested_df.withColumn("A_d", lit(1)))
