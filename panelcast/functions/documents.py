"""JSON response parsing that validates the document strictly but tolerates malformed items."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    **_UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'

# Items are re-serialized as JSON strings, and the JSON writer rejects nesting over 1,000 levels.
_MAX_NESTING_DEPTH = 500


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def parse_object(body: Column, field_ddls: Sequence[str]) -> Column:
    """Parse ``body`` into a struct; null unless it is a single JSON object matching ``field_ddls``.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel that is reached only if the rest is whitespace.
    """
    sentinel = octet_length(body)
    wrapped = concat(lit('{"parts":['), body, format_string(',{"_end":%d}]}', sentinel))
    fields = ", ".join([*field_ddls, "_end: string"])
    schema = f"parts array<struct<{fields}>>, _fault string"

    def unwrap(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_complete = (size(parts) == 2) & (
            get(parts, 1)["_end"] == sentinel.cast("string")
        )
        return when(parsed["_fault"].isNull() & is_complete, get(parts, 0))

    return evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_arrays(body: Column, array_names: Sequence[str], item_schema: str) -> Column:
    """Parse the named arrays into a struct; null unless ``body`` is a single JSON object.

    A missing or non-array field is null. Bodies that match the schema are parsed once. The rest
    are reparsed item by item, so an invalid value nulls only its own field and a non-object item
    becomes null. There is no limit on nesting depth or on the length of keys, strings and numbers.
    """
    strict_result = parse_object(
        body, [f"{name}: array<{item_schema}>" for name in array_names]
    )

    def parse_item(item: Column, masked: Column) -> Column:
        return when(
            masked.startswith("{"),
            from_json(item, item_schema, _UNLIMITED_JSON_OPTIONS),
        )

    def parse_per_item(truncated_body: Column) -> Column:
        fields = []
        for name in array_names:
            raw_items, masked_items = (
                from_json(json_text, f"{name} array<string>", _UNLIMITED_JSON_OPTIONS)[
                    name
                ]
                for json_text in (truncated_body, _blank_string_values(truncated_body))
            )
            fields.append(zip_with(raw_items, masked_items, parse_item).alias(name))
        return struct(*fields, lit(None).cast("string").alias("_end"))

    def parse_permissive(sanitized_body: Column) -> Column:
        is_object = parse_object(sanitized_body, []).isNotNull()
        return when(
            is_object,
            evaluate_once(_nullify_deep_values(sanitized_body), parse_per_item),
        )

    return coalesce(
        strict_result, evaluate_once(_shorten_long_tokens(body), parse_permissive)
    )


def _shorten_long_tokens(body: Column) -> Column:
    """Shorten tokens to fit the parser's limits: 50,000 characters per key, 1,000 per number.

    Valid keys of 10,000 characters or more are emptied, since no schema field name is that long.
    Digit sequences are truncated to 300 digits, which is more precision than any column holds.
    """
    long_key = rf'(")(?=(?:[^"\\]|\\.){{10000}}+){_VALID_STRING_CONTENT}("\s*+:)'
    string_literal = f'("{_STRING_CONTENT}"?)'
    long_number = "([0-9]{300})[0-9]++"
    return regexp_replace(
        body, f"{long_key}|{string_literal}|{long_number}", "$1$2$3$4"
    )


def _nullify_deep_values(body: Column) -> Column:
    """Replace arrays and objects nested deeper than ``_MAX_NESTING_DEPTH`` in valid JSON with null.

    The text is split into tokens before each bracket. If the token at index i is the k-th opening
    token, then i - k closing tokens precede it, so its depth follows from the two indexes without
    a sequential scan.
    """

    def is_open(token: Column) -> Column:
        return token["text"].substr(1, 1).isin("[", "{")

    def limit_depth(tokens: Column) -> Column:
        opening = F.filter(tokens, is_open)
        closing = F.filter(tokens, lambda token: ~is_open(token))
        retained_tokens = concat(
            F.filter(
                opening, lambda token, k: 2 * k + 1 - token["i"] <= _MAX_NESTING_DEPTH
            ),
            transform(
                closing, lambda token, k: rewrite_closing(token, token["i"] - 2 * k - 1)
            ),
        )
        return array_join(sort_array(retained_tokens)["text"], "")

    def rewrite_closing(token: Column, depth: Column) -> Column:
        nulled = concat(lit("null"), substr(token["text"], lit(2)))
        text = when(depth < _MAX_NESTING_DEPTH, token["text"]).when(
            depth == _MAX_NESTING_DEPTH, nulled
        )
        return with_index(text, token["i"])

    def with_index(text: Column, i: Column) -> Column:
        return struct(i.alias("i"), text.alias("text"))

    token_pattern = rf'[\[\]{{}}](?:[^"\[\]{{}}]++|"{_STRING_CONTENT}")*+'
    tokens = transform(regexp_extract_all(body, lit(token_pattern), 0), with_index)
    may_exceed_depth = regexp_count(body, lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    return when(may_exceed_depth, evaluate_once(tokens, limit_depth)).otherwise(body)


def _blank_string_values(body: Column) -> Column:
    """Blank string values (not keys) so items read as text cannot be mistaken for objects."""
    return regexp_replace(
        body, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}("?)', "$1$2$3"
    )
