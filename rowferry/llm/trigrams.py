"""A trigram index and Boolean queries over it for prefiltering regex searches.

Any match of ``api_?key`` contains "api" and "key", plus either "pik" and "ike" or the three
trigrams spanning the underscore. Texts without them cannot match and are skipped. Trigrams are
three bytes of the lowercased text, so one index serves case-sensitive and insensitive patterns.

Queries may return false positives but never false negatives. Unsupported patterns match all texts.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.keys import document_key

# Maximum number of literals a subpattern may expand to before it is split up.
_MAX_EXPANSIONS = 16
# Process long texts in overlapping chunks to avoid materializing an array of every position.
_CHUNK_BYTES = 1 << 16
# Syntax that Python accepts but interprets differently from Java: nested classes and some flags.
_JAVA_ONLY_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*[ux]")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``parts``, which are trigrams or nested queries."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query, or an empty set if it matches every text."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds(self, trigram_codes: Column) -> Column:
        """Return whether an array of `encode_trigram` values satisfies the query."""
        conditions = (
            (
                F.array_contains(trigram_codes, encode_trigram(p))
                if isinstance(p, str)
                else p.holds(trigram_codes)
            )
            for p in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def encode_trigram(trigram: str | Column) -> Column:
    """Return the 32-bit hash used as a trigram's index key."""
    return F.hash(F.lit(trigram.encode()) if isinstance(trigram, str) else trigram)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct ``trigram`` and document ``key``.

    Save the index to search a corpus repeatedly. If it is queried directly, only the required
    posting lists are built, because Spark pushes the search filter down below the shuffle.
    """
    lowercased_df = docs.select(
        document_key(), F.lower("text").cast("binary").alias("bytes")
    )
    last_pos = F.greatest(F.length("bytes") - 2, F.lit(1))
    chunks = F.transform(
        F.sequence(F.lit(1), last_pos, F.lit(_CHUNK_BYTES)),
        lambda start: F.substring("bytes", start, _CHUNK_BYTES + 2),
    )
    return (
        lowercased_df.select("key", F.explode(chunks).alias("bytes"))
        .where(F.length("bytes") >= 3)
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_pos)))
        .select(
            encode_trigram(F.substring("bytes", F.col("at"), 3)).alias("trigram"),
            "key.*",
        )
        .distinct()
        .select("trigram", F.struct("doc_id", "text_hash").alias("key"))
    )


def search_postings(postings: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the ``key`` of each document matching any query, with one ``hits`` flag per query.

    Posting lists are intersected by grouping on document, so each group is bounded by the number
    of trigrams in the queries. Every query must contain at least one trigram.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    hits = F.array(*(query.holds(F.col("present")) for query in queries))
    return (
        postings.where(F.col("trigram").isin(*map(encode_trigram, query_trigrams)))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select("key", hits.alias("hits"))
        .where(F.array_contains("hits", True))
    )


def regex_to_trigram_query(pattern: str) -> TrigramQuery:
    """Convert a Java regex to a query satisfied by every text that contains a match."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_to_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _and_query(parts: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct_parts = tuple(dict.fromkeys(parts))
    return (
        MATCH_ALL
        if MATCH_ALL in distinct_parts
        else TrigramQuery(False, distinct_parts)
    )


def _literals_to_query(literals: set[str]) -> TrigramQuery:
    return _or_query(
        _and_query(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(literals)
    )


def _sequence_to_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Greedily expand consecutive nodes into literal sets and require one literal from each set."""
    parts, literals = [], {""}
    for node in nodes:
        node_literals = _expand_literals(node)
        if extended := _concat_literals([literals, node_literals]):
            literals = extended
        else:
            parts += [
                _literals_to_query(literals),
                MATCH_ALL if node_literals else _node_to_query(node),
            ]
            literals = node_literals or {""}
    return _and_query([*parts, _literals_to_query(literals)])


def _node_to_query(node: tuple) -> TrigramQuery:
    opcode, value = node
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_to_query, value[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _sequence_to_query(value[-1])
    return MATCH_ALL


def _expand_literals(node: tuple) -> set[str] | None:
    """Return all of a node's matches in lowercase, or None if too many or not printable ASCII."""
    opcode, value = node
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if " " <= chr(value) <= "~" else None
    if opcode is syntax.IN:
        return _union_literals(map(_expand_literals, value))
    if opcode is syntax.BRANCH:
        return _union_literals(
            _concat_literals(map(_expand_literals, branch)) for branch in value[1]
        )
    if opcode is syntax.SUBPATTERN:
        return _concat_literals(map(_expand_literals, value[-1]))
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_EXPANSIONS:
        body_literals = _concat_literals(map(_expand_literals, value[-1]))
        return _union_literals(
            _concat_literals([body_literals] * n) for n in range(value[0], value[1] + 1)
        )
    return None


def _union_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    result = set()
    for literals in literal_sets:
        if literals is None or len(result := result | literals) > _MAX_EXPANSIONS:
            return None
    return result


def _concat_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    result = {""}
    for literals in literal_sets:
        if literals is None or len(result) * len(literals) > _MAX_EXPANSIONS:
            return None
        result = set(map("".join, product(result, literals)))
    return result
