"""Test JSON path profiling against a recursive reference implementation, using synthetic bodies."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.functions.json_members import count_members
from panelcast.plans.inventory import profile_json_paths
from panelcast.sources import feeds, schemas
from tests.building import NOON, make_response, table
from tests.comparing import assert_same_rows

KEY_STRATEGY = st.text("aA .[]é", max_size=2)
SCALAR_STRATEGY = (
    st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | st.text(max_size=3)
)
JSON_VALUE_STRATEGY = st.recursive(
    SCALAR_STRATEGY,
    lambda children: st.lists(children) | st.dictionaries(KEY_STRATEGY, children),
)
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Exceeds the recursion limit of Python's built-in JSON decoder.
NESTING_DEPTH = 12_000


def reference_path_types(path: str, value: object) -> list[tuple[str, str]]:
    text = json.dumps(value)
    path_types = [
        (
            path,
            JSON_TYPE_BY_FIRST_CHAR.get(
                text[0], "integer" if text.lstrip("-").isdigit() else "number"
            ),
        )
    ]
    if isinstance(value, dict):
        path_types += [
            member
            for key in value
            for member in reference_path_types(f"{path}.{key}", value[key])
        ]
    if isinstance(value, list):
        path_types += [
            member
            for item in value
            for member in reference_path_types(f"{path}[]", item)
        ]
    return path_types


@given(st.dictionaries(KEY_STRATEGY, JSON_VALUE_STRATEGY), st.none() | st.just(2))
def test_counts_match_recursive_reference(document, indent):
    assert count_members(json.dumps(document, indent=indent)) == Counter(
        reference_path_types("$", document)[1:]
    )


@pytest.mark.parametrize(
    "body",
    ["", "[{}]", '"a"', '{"a": 1} x', '{"a": NaN}', '{"a": -Infinity}', '{"a": [1,]}'],
)
def test_ignores_malformed_and_non_object_bodies(body):
    assert not count_members(body)


def test_handles_deep_nesting_and_long_tokens():
    long_key = "k" * 60_000
    nested = (
        "[" * NESTING_DEPTH + '{"]": 1e3}, "["' + "], null" * (NESTING_DEPTH - 1) + "]"
    )
    counts = count_members(f'{{"{long_key}": {"9" * 9000}, "a": {nested}}}')
    innermost_path = "$.a" + "[]" * NESTING_DEPTH
    assert (
        counts[f"$.{long_key}", "integer"]
        == counts[f"{innermost_path}.]", "number"]
        == 1
    )
    assert counts[innermost_path, "string"] == counts["$.a[]", "null"] == 1
    assert counts.total() == 2 * NESTING_DEPTH + 3


@pytest.mark.parametrize("fault", ["1 2", "NaN", "[", "]", "{]", '"'])
def test_deeply_nested_syntax_error_invalidates_body(fault):
    assert not count_members(
        f'{{"a": {"[" * NESTING_DEPTH}{fault}{"]" * NESTING_DEPTH}}}'
    )


def test_profile_aggregates_counts_and_date_range_per_feed(spark):
    later_timestamp = NOON + timedelta(days=3)
    docs = [
        make_response(1, '{"a": "gone", "\\u0061": [1, -0, 1.0]}'),
        make_response(2, '{"a": [2], "\\ud800": {}}', fetched_at=later_timestamp),
        make_response(3, '{"a": [3]}', http_status=500),
        make_response(4, None),
    ]
    docs_df, empty_df = (
        table(spark, schemas.STANDINGS_DOCS, rows) for rows in (docs, [])
    )
    first_date = NOON.date()
    last_date = later_timestamp.date()
    assert_same_rows(
        profile_json_paths([(feeds.STANDINGS, docs_df), (feeds.ROSTERS, empty_df)]),
        [
            ("standings_docs", "$.a", "array", 2, 2, first_date, last_date),
            ("standings_docs", "$.a[]", "integer", 3, 2, first_date, last_date),
            ("standings_docs", "$.a[]", "number", 1, 1, first_date, first_date),
            ("standings_docs", "$.?", "object", 1, 1, last_date, last_date),
        ],
    )
