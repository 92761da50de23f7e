"""Mix data sources according to target weights that change during training.

Training runs from time 0 to time 1, and each source has a weight schedule over that interval. The
schedule's integral determines the source's share of the mix. Its integral up to a given time,
scaled to that share, is the source's cumulative demand: how much of it has been consumed by then.

A source's documents are concatenated in a deterministic random order and repeated as needed to
reach its target. A document's position is the time at which cumulative demand reaches its midpoint.
Sorting all documents by position therefore interleaves the sources at their scheduled rates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.errors import JobError
from rowferry.functions.arrays import let
from rowferry.llm.columns import unique_column_name
from rowferry.llm.keys import document_key, join_on_document_key
from rowferry.llm.totals import with_exclusive_running_sum
from rowferry.operators.joins import null_safe_join
from rowferry.scratch import materialize
from rowferry.session import get_shuffle_partitions

Source = str | None

_SOURCES_SCHEMA = (
    "source string, source_size long, target double, passes int, remainder double, parts long, "
    "area double, "
    "stretches array<struct<area: double, time: double, weight: double, slope: double>>"
)
_PARTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear weight schedule from time 0 to 1, defined by (time, weight) ``knots``.

    Two knots at the same time define a step.
    """

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times = [time for time, _ in self.knots]
        if times[:1] != [0] or times[-1] != 1 or times != sorted(times):
            raise JobError("A schedule's times must rise from 0 to 1")
        if not all(0 <= weight < math.inf for _, weight in self.knots):
            raise JobError("A schedule's weights must be finite and not negative")

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Schedule:
        """Create a linear schedule between two weights, which may be equal."""
        return cls(((0, start_weight), (1, end_weight)))

    def areas(self) -> list[float]:
        """Return the integral of the weight up to each knot."""
        segment_areas = (
            (t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(self.knots)
        )
        return list(accumulate(segment_areas, initial=0.0))

    def stretches(self) -> list[dict[str, float]]:
        """Return cumulative area, time, weight and slope at the start of each non-zero segment."""
        return [
            {"area": area, "time": t0, "weight": w0, "slope": (w1 - w0) / (t1 - t0)}
            for area, ((t0, w0), (t1, w1)) in zip(
                self.areas(), pairwise(self.knots), strict=False
            )
            if t1 > t0 and w0 + w1 > 0
        ]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for a training data mix.

    Attributes:
        schedules: weight schedule per source; None is the null source. Unlisted sources are
            excluded.
        volume: size of the mix, as a multiple of the total size of the scheduled sources.
        max_passes: maximum number of times a document may appear. Demand that a source cannot meet
            within this limit is redistributed to the other sources by weight.
        seed: random seed for the document order within each source.
    """

    schedules: Mapping[Source, Schedule]
    volume: float = 1.0
    max_passes: int = 2
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target size in the mix, given the source sizes."""
        weights = {
            source: Fraction(self.schedules[source].areas()[-1]) for source in sizes
        }
        targets = dict.fromkeys(sizes, Fraction(0))
        demand = Fraction(self.volume) * sum(sizes.values())
        weight_sum = sum(weights.values())
        for source in sorted(
            filter(weights.get, sizes), key=lambda s: sizes[s] / weights[s]
        ):
            capacity = Fraction(self.max_passes * sizes[source])
            targets[source] = min(demand * weights[source] / weight_sum, capacity)
            demand = demand - targets[source]
            weight_sum = weight_sum - weights[source]
        return targets


def list_sources(docs: DataFrame, most: int = 100_000) -> list[Source]:
    """Return the distinct sources in code point order, null last. Raise if more than ``most``."""
    sources = [row[0] for row in docs.select("source").distinct().take(most + 1)]
    if len(sources) > most:
        raise JobError(
            f"There are over {most} sources; group them before giving them schedules"
        )
    return sorted(sources, key=lambda source: (source is None, source))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Assign training positions to each document of a scheduled ``source``, without shuffling text.

    ``size`` is the document size expression: word count by default, or a token count column.
    The result has each document's ``key``, ``source`` and ``size``, its source's ``source_size``
    and ``target``, and its ``positions``: one time from 0 to 1 for each pass that includes it.

    Documents are never split, regardless of length. In a source's final partial pass, the gap after
    the last document that fits is filled by the remaining document closest in size, if that brings
    the total closer to the target. A null size or text counts as 0, and documents of size 0 are not
    selected. Rows with the same id, text and source share one plan row, which counts them in
    ``copies``. Other columns are ignored. The plan is independent of row order and partitioning.
    """
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.groupBy(document_key("source"), "source").agg(
            F.max(size).alias("size"), F.count("*").alias("copies")
        )
    ).withColumn("mass", F.col("size") * F.col("copies"))
    source_stats = F.broadcast(_compute_source_stats(doc_sizes, curriculum))
    with_offsets = _with_cumulative_mass(doc_sizes, source_stats, curriculum.seed)

    offset = F.col("before")
    mass = F.col("mass")
    passes = F.col("passes")
    fits = offset + mass <= F.col("remainder")
    last_pass_offset = F.when(fits, offset).when(
        offset == F.col("closer"), F.col("filled")
    )

    def position_in_pass(pass_index: Column) -> Column:
        midpoint = (
            F.when(pass_index < passes, offset).otherwise(last_pass_offset) + mass / 2
        )
        return _invert_cumulative_demand(
            (pass_index * F.col("source_size") + midpoint) / F.col("target")
        )

    num_repeats = F.when(
        mass > 0, passes + last_pass_offset.isNotNull().cast("int")
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(F.lit(0), num_repeats), lambda _, i: position_in_pass(i)
    )
    with_cutoffs = null_safe_join(
        with_offsets,
        F.broadcast(_find_cutoff_documents(with_offsets.where(~fits))),
        ["source"],
        "left",
    )
    return with_cutoffs.select(
        "key",
        "source",
        "size",
        "copies",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    position: str | None = "position",
) -> DataFrame:
    """Return the rows selected by `plan_mix`, once per pass, range-sorted by training position.

    Unless ``position`` is None, the position is written to that column, replacing any existing one.
    Ties are broken by id, text hash and source.
    """
    temp_col = unique_column_name(docs, "_position")
    plan = plan_mix(docs, curriculum, size).select(
        "key", F.explode("positions").alias(temp_col)
    )
    joined = join_on_document_key(docs, plan, "inner", "source")
    ordered = joined.orderBy(temp_col, "doc_id", F.xxhash64("text"), "source")
    return (
        ordered.withColumn(position, F.col(temp_col)) if position else ordered
    ).drop(temp_col)


def _compute_source_stats(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per scheduled source that has documents, so at most one per schedule."""
    spark = doc_sizes.sparkSession
    scheduled_sources = pa.table(
        {"source": pa.array(list(curriculum.schedules), pa.string())}
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("mass").alias("mass"), F.count("*").alias("rows")
    )
    source_totals = null_safe_join(
        totals,
        F.broadcast(spark.createDataFrame(scheduled_sources)),
        ["source"],
        "semi",
    ).collect()
    targets = curriculum.targets({source: mass for source, mass, _ in source_totals})
    total_parts = _PARTS_PER_PARTITION * get_shuffle_partitions(spark)
    total_rows = sum(num_rows for _, _, num_rows in source_totals)
    stats = [
        {
            "source": source,
            "source_size": mass,
            "target": float(targets[source]),
            "passes": targets[source] // max(mass, 1),
            "remainder": float(targets[source] % max(mass, 1)),
            "parts": math.ceil(total_parts * num_rows / total_rows),
            "area": curriculum.schedules[source].areas()[-1],
            "stretches": curriculum.schedules[source].stretches(),
        }
        for source, mass, num_rows in source_totals
    ]
    schema = StructType.fromDDL(_SOURCES_SCHEMA)
    return spark.createDataFrame(
        pa.Table.from_pylist(stats, to_arrow_schema(schema)), schema
    )


def _with_cumulative_mass(
    doc_sizes: DataFrame, source_stats: DataFrame, seed: int
) -> DataFrame:
    """Add the source statistics and ``before``, the exclusive running sum of mass per source.

    Each source's random order is split into ranges (parts), in proportion to its row count.
    """
    randomised = null_safe_join(
        doc_sizes, source_stats.select("source", "parts"), ["source"], "inner"
    ).withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 1))
    bucketed = randomised.withColumn(
        "part", F.floor(F.col("draw") / 2.0**63 * F.col("parts"))
    )
    with_offsets = with_exclusive_running_sum(
        bucketed,
        "before",
        value="mass",
        key="source",
        part="part",
        order=["draw", "key"],
    )
    return null_safe_join(
        materialize(with_offsets.drop("draw", "part", "parts")),
        source_stats,
        ["source"],
        "inner",
    )


def _find_cutoff_documents(overflow_docs: DataFrame) -> DataFrame:
    """Find the document that best completes each source's final partial pass.

    ``filled`` is the mass already in that pass, and ``closer`` is the chosen document's offset.
    """
    spans_cutoff = F.col("before") <= F.col("remainder")
    filled = overflow_docs.where(spans_cutoff).select(
        "source", F.col("before").alias("filled")
    )
    gap = F.col("remainder") - F.col("filled")
    abs_error = F.abs(F.col("mass") - gap)
    return (
        null_safe_join(overflow_docs, F.broadcast(filled), ["source"], "inner")
        .where(abs_error < gap)
        .groupBy("source", "filled")
        .agg(F.min(F.struct(abs_error, "before"))["before"].alias("closer"))
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which cumulative demand reaches ``fraction`` of a source's target.

    Within a segment the area is quadratic in time. This form of the quadratic formula also holds
    when the slope is 0.
    """

    def solve(area: Column) -> Column:
        started_segments = F.filter("stretches", lambda segment: segment["area"] < area)
        return let(
            F.element_at(started_segments, -1),
            lambda segment: solve_segment(segment, area - segment["area"]),
        )

    def solve_segment(segment: Column, remaining_area: Column) -> Column:
        weight = segment["weight"]
        end_weight = F.sqrt(
            F.greatest(
                weight * weight + 2 * segment["slope"] * remaining_area, F.lit(0)
            )
        )
        return segment["time"] + 2 * remaining_area / (weight + end_weight)

    return let(fraction * F.col("area"), solve)
