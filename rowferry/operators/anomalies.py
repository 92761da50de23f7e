"""Anomaly scoring for the commits in a change feed.

Data corruption tends to be systematic: one program applies the same edit to many rows. Each change
is therefore described by patterns, such as ``delete``, ``amount nulled`` or ``amount x1.010e+00``,
and the baseline frequency of each pattern is estimated from the feed itself. A change is anomalous
if its writer produces one of its patterns far more often than the rest of the feed does, either
within that hour (a burst) or over the whole feed (gradual corruption that write counts would miss).
Regardless of writer, a change is also anomalous if it multiplies a number by a factor that occurs
far more often than neighbouring factors. The further that factor is from 1, the higher the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from rowferry.functions.times import HOUR, previous_instant, period_index
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.operators.joins import null_safe_join, skew_aware_join
from rowferry.operators.sequences import add_running_max
from rowferry.scratch import materialize

# Standard deviations subtracted from each count, so that random noise does not score.
_SCORE_PENALTY = 3.0
# Sentinel hour index for counts aggregated over all hours.
_GLOBAL_PERIOD = -(2**62)
# Neighbouring factors share the first two of their four significant digits.
_NEIGHBOURING_FACTORS = 99


def score_commits(feed: ChangeFeed, writer_column: str) -> DataFrame:
    """Score each commit that overwrote or deleted rows, ordered by descending anomaly score.

    A commit is one writer's versions at one ``commit_ts``. Its ``score`` is the natural log of the
    observed-to-expected ratio of its most anomalous ``pattern``, plus the absolute log of the
    factor for a recurring factor, or 0 if no pattern is anomalous. ``read_ts`` is the timestamp to
    read at to recover the rows affected by its ``changes``.
    """
    changes = materialize(_extract_change_patterns(feed, writer_column))
    patterns = changes.select("commit_ts", "writer", "hour", F.posexplode("patterns"))
    patterns = patterns.toDF("commit_ts", "writer", "hour", "place", "pattern")
    period_patterns = patterns.withColumn("period", _change_periods())
    pattern_scores = _score_excess_patterns(patterns, changes.count())
    flagged = (
        skew_aware_join(
            period_patterns, pattern_scores, ["writer", "period", "pattern"], "inner"
        )
        .groupBy("commit_ts", "writer")
        .agg(F.max(F.struct("score", "pattern")).alias("worst"))
    )
    commits = changes.groupBy("commit_ts", "writer").agg(F.count("*").alias("changes"))
    scored = null_safe_join(commits, flagged, ["commit_ts", "writer"], "left").select(
        "commit_ts",
        F.col("writer").alias(writer_column),
        "changes",
        F.zeroifnull("worst.score").alias("score"),
        "worst.pattern",
        previous_instant(F.col("commit_ts")).alias("read_ts"),
    )
    return scored.orderBy(F.desc("score"), "commit_ts", writer_column)


def _extract_change_patterns(feed: ChangeFeed, writer_column: str) -> DataFrame:
    """Return each change to an existing row with its ``patterns``, the summary pattern first."""
    versions = feed.select(writer_column, *feed.values)
    row = F.struct(COMMIT_COLUMN, DELETED_COLUMN, *feed.values)
    changes = add_running_max(
        versions, feed.spec, F.unix_micros(COMMIT_COLUMN), row, "_old"
    )

    fields = [versions.schema[name] for name in feed.values]
    edits = {f"_edit_{field.name}": _classify_edit(field) for field in fields}
    factors = [
        _change_factor(field)
        for field in fields
        if isinstance(field.dataType, NumericType)
    ]
    summary = F.concat(F.lit("update("), F.concat_ws(", ", *edits), F.lit(")"))
    update_patterns = F.array_compact(F.array(summary, *edits, *factors))
    patterns = F.when(F.col(DELETED_COLUMN), F.array(F.lit("delete"))).otherwise(
        update_patterns
    )
    return (
        changes.where(~F.col("_old")[DELETED_COLUMN])
        .withColumns(edits)
        .select(
            COMMIT_COLUMN,
            writer_column,
            period_index(F.col(COMMIT_COLUMN), HOUR),
            patterns,
        )
        .toDF("commit_ts", "writer", "hour", "patterns")
    )


def _change_periods() -> Column:
    """Explode a change into its two aggregation periods: its hour and the global period."""
    return F.explode(F.array("hour", F.lit(_GLOBAL_PERIOD)))


def _classify_edit(field: StructField) -> Column:
    """Return a label for how a column was modified, or null if it is unchanged."""
    old = F.col(f"_old.{field.name}")
    new = F.col(field.name)
    edit_type = F.when(old.eqNullSafe(new), None).when(new.isNull(), "nulled")
    edit_type = edit_type.when(old.isNull(), "filled")
    if isinstance(field.dataType, StringType):
        edit_type = edit_type.when(old.startswith(new), "cut short").when(
            new.contains(old), "padded"
        )
        edit_type = edit_type.when(F.lower(old) == F.lower(new), "recased")
    return F.concat(F.lit(f"{field.name} "), edit_type.otherwise("changed"))


def _change_factor(field: StructField) -> Column:
    """Return a label with a numeric column's new-to-old ratio, to four significant digits."""
    old = F.col(f"_old.{field.name}")
    new = F.col(field.name)
    factor = F.try_divide(new.cast("double"), old.cast("double"))
    return F.when(
        (old != new) & (old != 0), F.format_string(f"{field.name} x%.3e", factor)
    )


def _score_excess_patterns(patterns: DataFrame, total_changes: int) -> DataFrame:
    """Return a ``score`` for each writer, period and pattern that occurs more than expected."""
    counts = materialize(
        patterns.groupBy(
            "writer", "hour", "pattern", (F.col("place") == 0).alias("is_summary")
        )
        .count()
        .withColumn("period", _change_periods())
        .groupBy("writer", "period", "pattern", "is_summary")
        .agg(F.sum("count").alias("seen"))
    )
    summary_counts = counts.where("is_summary")
    is_global = F.col("period") == _GLOBAL_PERIOD
    group_sizes = summary_counts.groupBy("writer", "period").agg(
        F.sum("seen").alias("size")
    )
    totals = (
        counts.where(is_global).groupBy("pattern").agg(F.sum("seen").alias("total"))
    )

    observed = F.col("seen")
    group_size = F.col("size")
    lower_bound = observed - _SCORE_PENALTY * F.sqrt(observed)
    baseline_rate = (F.col("total") - observed + 1) / (total_changes - group_size + 1)
    candidates = skew_aware_join(
        counts.where(lower_bound > 1), group_sizes, ["writer", "period"]
    )
    group_columns = ["writer", "period", "pattern"]
    writer_scores = skew_aware_join(candidates, totals, ["pattern"]).select(
        *group_columns,
        F.ln(lower_bound / (group_size * baseline_rate + 1)).alias("score"),
    )
    factor_scores = skew_aware_join(
        counts.where(is_global), _score_recurring_factors(totals), ["pattern"], "inner"
    )
    scores = writer_scores.union(factor_scores.select(*group_columns, "score")).where(
        "score > 0"
    )
    return scores.groupBy(*group_columns).agg(F.max("score").alias("score"))


def _score_recurring_factors(totals: DataFrame) -> DataFrame:
    """Return a ``score`` for each non-zero factor that is far more frequent than its neighbours."""
    factor = F.regexp_extract("pattern", r" x-?(\d\.\d{3}e[+-]\d+)$", 1).try_cast(
        "double"
    )
    neighbour_window = Window.partitionBy(
        F.regexp_replace("pattern", r"\d\d(e[+-]\d+)$", "$1")
    )
    total = F.col("total")
    expected = (F.sum(total).over(neighbour_window) - total) / _NEIGHBOURING_FACTORS
    return (
        totals.where(factor > 0)
        .withColumn("excess", (total - _SCORE_PENALTY * F.sqrt(total)) / (expected + 1))
        .where("excess > 1")
        .select("pattern", (F.ln("excess") + F.abs(F.ln(factor))).alias("score"))
    )
