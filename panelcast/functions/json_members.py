"""Profile the paths and types of all values in a JSON object, at any nesting depth."""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterable

from pyspark import cloudpickle

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}

_STRING_OR_BRACKET = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?|([\[{])|([\]}])')
_MAX_DEPTH_PER_CHUNK = 200

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_members(body: str) -> Counter[tuple[str, str]]:
    """Count non-root values by (path, type); empty unless ``body`` is a single JSON object."""
    try:
        root = _decode_deeply_nested(body)
    except ValueError:
        root = None
    counts: Counter[tuple[str, str]] = Counter()
    stack = [("$", [root])] if isinstance(root, dict) else []
    while stack:
        path, containers = stack.pop()
        for segment, values in _group_children_by_key(containers).items():
            child_path = path + segment.encode(errors="replace").decode()
            for value_type, n_values in Counter(map(type, values)).items():
                counts[child_path, _JSON_TYPE_NAMES[value_type]] += n_values
            if nested := [value for value in values if isinstance(value, dict | list)]:
                stack.append((child_path, nested))
    return counts


def _group_children_by_key(containers: list) -> dict[str, list]:
    """Group the direct children of ``containers`` by path segment (``.key`` or ``[]``)."""
    children: dict[str, list] = {}
    for container in containers:
        if isinstance(container, list):
            children.setdefault("[]", []).extend(container)
        else:
            for key, value in container.items():
                children.setdefault(f".{key}", []).append(value)
    return children


def _decode_deeply_nested(text: str) -> object:
    """Decode JSON, falling back to depth-limited chunks (innermost first) on ``RecursionError``."""
    try:
        return _decode_chunk(text, ())
    except RecursionError:
        pass
    stack, depth, offset = [([], [])], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        open_bracket, close_bracket = token.groups()
        depth += bool(open_bracket)
        if (
            (open_bracket or close_bracket)
            and depth > 0
            and depth % _MAX_DEPTH_PER_CHUNK == 0
        ):
            split_pos = token.start() if open_bracket else token.end()
            stack[-1][0].append(text[offset:split_pos])
            offset = split_pos
            if open_bracket:
                stack.append(([], []))
            else:
                fragments, nested_values = stack.pop()
                stack[-1][1].append(
                    _decode_chunk(" NaN ".join(fragments), nested_values)
                )
        depth -= bool(close_bracket)
    if len(stack) > 1:
        raise ValueError("the text ends inside a value")
    fragments, nested_values = stack.pop()
    return _decode_chunk(" NaN ".join([*fragments, text[offset:]]), nested_values)


def _decode_chunk(text: str, nested_values: Iterable[object]) -> object:
    """Decode a chunk, replacing each ``NaN`` placeholder with the next of ``nested_values``.

    ``NaN`` works as a placeholder because it is not valid JSON. All numbers decode to 0.
    """
    remaining = iter(nested_values)

    def substitute(constant: str) -> object:
        if (value := next(remaining, None)) is None:
            raise ValueError(f"{constant} is not JSON")
        return value

    return json.loads(
        text,
        parse_int=lambda _: 0,
        parse_float=lambda _: 0.0,
        parse_constant=substitute,
    )
