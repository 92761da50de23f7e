"""Query plan metadata that Spark exposes only through its JVM objects.

All plan inspection lives here, so there is only one module to check when upgrading Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class QueryMetadata:
    """Metadata from a parsed SQL query, available before its tables are resolved.

    Attributes:
        tables: the lowercase names of the tables that the query reads.
        unnamed_constants: the positions of unaliased literals in the select list, which Spark
            names after their values. Positions that follow a ``*`` are indexed from the end.
        starred_constants: the lowercase names of unaliased subquery literals that reach the
            result through ``*`` expansion.
    """

    tables: frozenset[str]
    unnamed_constants: tuple[int, ...]
    starred_constants: frozenset[str]


def parse_query_metadata(spark: SparkSession, sql: str) -> QueryMetadata:
    """Extract query metadata with Spark's SQL parser, which rejects non-query statements."""
    plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    tables = _tables(plan, frozenset())
    literal_names = _collect_literal_names(plan, {}, is_outermost=True)
    return QueryMetadata(
        frozenset(tables),
        tuple(_find_unaliased_literal_positions(plan)),
        frozenset(literal_names),
    )


def is_deterministic_scan(df: DataFrame) -> bool:
    """Return whether the plan is only deterministic filters and projections on a fixed file list.

    Time-dependent expressions do not qualify. Such a scan always returns the same rows, and
    rerunning it costs no more than reading a materialized copy.
    """
    query_execution = df._jdf.queryExecution()
    node = query_execution.optimizedPlan()
    while node.nodeName() in ("Project", "Filter") and node.subqueries().isEmpty():
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return False
    tree_patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    analyzed_plan = query_execution.analyzed()
    return (
        node.relation().getClass().getSimpleName() == "HadoopFsRelation"
        and node.relation().location().getClass().getSimpleName() == "InMemoryFileIndex"
        and analyzed_plan.deterministic()
        and not analyzed_plan.containsPattern(tree_patterns.CURRENT_LIKE())
    )


def is_provably_distinct(df: DataFrame) -> bool:
    """Return whether Spark can prove from the plan alone that there are no duplicate rows."""
    return df._jdf.queryExecution().optimizedPlan().distinctKeys().nonEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within `get_broadcast_threshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing is to be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _tables(plan: Any, cte_names: frozenset[str]) -> Iterator[str]:
    """Yield the names of the tables that a parsed query reads, excluding CTEs in scope."""
    node_name = plan.nodeName()
    if node_name == "UnresolvedRelation":
        yield from {plan.tableName().lower()} - cte_names
        return
    for subquery in _seq_to_list(plan.innerChildren()):
        if node_name != "UnresolvedWith":
            yield from _tables(subquery, cte_names)
            continue
        updated_cte_names = cte_names | {subquery.alias().lower()}
        yield from _tables(
            subquery, updated_cte_names if plan.allowRecursion() else cte_names
        )
        cte_names = updated_cte_names
    for child in _seq_to_list(plan.children()):
        yield from _tables(child, cte_names)


def _find_unaliased_literal_positions(plan: Any) -> Iterator[int]:
    select_list = _get_select_list(plan)
    star_positions = [
        position
        for position, expr in enumerate(select_list)
        if "Star" in expr.nodeName()
    ]
    for position, expr in enumerate(select_list):
        if _is_unaliased_literal(expr):
            if not star_positions or position < star_positions[0]:
                yield position
            elif position > star_positions[-1]:
                yield position - len(select_list)


def _is_unaliased_literal(expr: Any) -> bool:
    return expr.nodeName() == "UnresolvedAlias" and expr.child().nodeName() == "Literal"


def _collect_literal_names(
    plan: Any,
    cte_literals: dict[str, set[str]],
    table_filter: str | None = None,
    is_outermost: bool = False,
) -> set[str]:
    """Return Spark's generated names for literals in a plan's output, optionally for one table."""
    node_name, children = plan.nodeName(), _seq_to_list(plan.children())
    if node_name == "UnresolvedRelation":
        table_name = plan.tableName().lower()
        return (
            cte_literals.get(table_name, set())
            if table_filter in (None, table_name)
            else set()
        )
    if node_name == "SubqueryAlias":
        matches_filter = table_filter in (None, plan.alias().lower())
        return (
            _collect_literal_names(children[0], cte_literals)
            if matches_filter
            else set()
        )
    if node_name in ("Project", "Aggregate"):
        literal_names, aliases = set(), set()
        for expr in _get_select_list(plan):
            if "Star" in expr.nodeName():
                qualifier = (
                    expr.target().get().last().lower()
                    if expr.target().isDefined()
                    else None
                )
                literal_names |= _collect_literal_names(
                    children[0], cte_literals, qualifier
                )
            elif expr.nodeName() == "Alias":
                aliases.add(expr.name().lower())
            elif _is_unaliased_literal(expr) and not is_outermost:
                literal_names |= {
                    expr.child().toString().lower(),
                    expr.child().sql().lower(),
                }
        return literal_names - aliases
    if node_name == "UnresolvedWith":
        for cte in _seq_to_list(plan.innerChildren()):
            cte_literals = cte_literals | {
                cte.alias().lower(): _collect_literal_names(cte, cte_literals)
            }
    elif node_name == "UnresolvedSubqueryColumnAliases":
        children = []
    elif node_name in ("Union", "Except", "Intersect"):
        children = children[:1]
    return set().union(
        *(
            _collect_literal_names(child, cte_literals, table_filter, is_outermost)
            for child in children
        )
    )


def _get_select_list(plan: Any) -> list[Any]:
    """Return the expressions of the outermost ``SELECT``, or of the first one in a set operation."""
    while plan.nodeName() not in ("Project", "Aggregate"):
        if plan.children().isEmpty():
            return []
        plan = plan.children().head()
    expressions = (
        plan.projectList()
        if plan.nodeName() == "Project"
        else plan.aggregateExpressions()
    )
    return _seq_to_list(expressions)


def _seq_to_list(scala_seq: Any) -> list[Any]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
