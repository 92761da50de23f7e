"""Strict JSON validation and typed member access.

Spark's JSON functions accept single quotes, ``NaN`` and trailing content, and they silently coerce
numbers to strings. Neither behavior is acceptable for a JSON column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.errors import JobError
from rowferry.functions.arrays import let, prefix_sums

# RFC 8259 tokens. Possessive quantifiers prevent regex stack overflows on long inputs.
_UNESCAPED_CHAR = r'[^"\\\x00-\x1F]'
_ESCAPE = r'\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4}'
_STRING_BODY = f"(?:{_UNESCAPED_CHAR}++|{_ESCAPE})*+"
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_WHITESPACE = r"[ \t\n\r]++"
_TOKEN_SEQUENCE = rf'\A(?:{_WHITESPACE}|"{_STRING_BODY}"|{_SCALAR}|[\[\]{{}},:])*+\z'

# A document's skeleton replaces each string with "s" and any other complete value with "v".
_FLAT_CONTAINER = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"
# Fast path: most documents nest no deeper than this, and collapsing level by level is fastest.
_COLLAPSE_PASSES = 3

_NO_PARSER_LIMITS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
# The parser's name length limit cannot be raised, so names too long to query are truncated to this.
_MAX_NAME_LENGTH = 10_000


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one RFC 8259 value, nested to any depth. False for null.

    Runs in O(n log n) time for n tokens, regardless of nesting.
    """
    skeleton = F.regexp_replace(text, f'"{_STRING_BODY}"', "s")
    skeleton = F.regexp_replace(
        F.regexp_replace(skeleton, _SCALAR, "v"), _WHITESPACE, ""
    )
    for _ in range(_COLLAPSE_PASSES):
        skeleton = F.regexp_replace(skeleton, _FLAT_CONTAINER, "v")

    def is_single_value(collapsed: Column) -> Column:
        valid_pattern = rf"\A[sv](?:{_FLAT_CONTAINER})*+\z"
        return collapsed.isin("s", "v") | _flatten_by_depth(collapsed).rlike(
            valid_pattern
        )

    return F.coalesce(
        text.rlike(_TOKEN_SEQUENCE) & let(skeleton, is_single_value), F.lit(False)
    )


def prepare_json_document(text: Column) -> Column:
    """Prepare JSON text for `get_string_member` and `get_integer_member`; null if it is invalid.

    Every string is prefixed with ``s`` so that it can be distinguished from a number after parsing.
    """
    value_pattern = f'"({_STRING_BODY})"(?!(?:{_WHITESPACE})?:)'
    name_pattern = (
        f'"((?:{_UNESCAPED_CHAR}|{_ESCAPE}){{0,{_MAX_NAME_LENGTH}}}+){_STRING_BODY}"'
    )
    return F.when(
        is_json(text),
        F.regexp_replace(text, f"{value_pattern}|{name_pattern}", '"s$1$2"'),
    )


def get_string_member(document: Column, *path: str) -> Column:
    """Return the decoded string at a path of member names; null if missing or not a string."""
    return F.get(
        F.regexp_extract_all(_get_member(document, path), F.lit(r"(?s)\As(.*)")), 0
    )


def get_integer_member(document: Column, *path: str) -> Column:
    """Return the 64-bit integer at a path; null for a fraction, an exponent or any other value."""
    return _get_member(document, path).try_cast("bigint")


def _get_member(document: Column, path: tuple[str, ...]) -> Column:
    if max(map(len, path)) >= _MAX_NAME_LENGTH // 2:
        raise JobError(
            f"A member's name must have under {_MAX_NAME_LENGTH // 2} characters"
        )
    schema = StringType()
    for name in reversed(path):
        schema = StructType([StructField(f"s{name}", schema)])
    parsed = F.from_json(document, schema, _NO_PARSER_LIMITS)
    for name in path:
        parsed = parsed.getField(f"s{name}")
    return parsed


def _flatten_by_depth(skeleton: Column) -> Column:
    """Sort a skeleton's tokens by depth, leaving a ``v`` placeholder for each container.

    The skeleton is well formed if and only if the result is one value followed by flat containers.
    """

    def is_opening(token: Column) -> Column:
        return token.isin("[", "{")

    def closing_flag(token: Column) -> Column:
        return token.isin("]", "}").cast("int")

    def sort_by_depth(tokens: Column) -> Column:
        def build_entries(depth: Column, index: Column) -> Column:
            def build_entry(level: Column, token: Column) -> Column:
                return F.struct(
                    level.alias("level"), index.alias("at"), token.alias("token")
                )

            entry = build_entry(depth + closing_flag(tokens[index]), tokens[index])
            placeholder = build_entry(depth - 1, F.lit("v"))
            return F.when(
                is_opening(tokens[index]), F.array(entry, placeholder)
            ).otherwise(F.array(entry))

        depth_deltas = F.transform(
            tokens, lambda token: is_opening(token).cast("int") - closing_flag(token)
        )
        entries = F.flatten(F.transform(prefix_sums(depth_deltas), build_entries))
        return F.array_join(F.sort_array(entries)["token"], "")

    return let(F.split(skeleton, ""), sort_by_depth)
