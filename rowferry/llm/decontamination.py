"""Detect and remove training documents that overlap with a benchmark.

`measure_contamination` and `drop_contaminated` index the corpus in a temporary folder. To reuse an
index for future benchmarks, persist a `PhraseIndex` and pass its matches to `summarise_matches`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.keys import join_on_document_key
from rowferry.llm.phrase_index import PhraseIndex
from rowferry.scratch import materialize, temporary_folder


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    See `PhraseIndex.search` for the matching rules and `summarise_matches` for the output columns.
    Null or empty text on either side has no words and never matches. Texts are indexed in full.
    Every input row gets an output row, including duplicates and null ids. Benchmark items with the
    same id are treated as one item. An empty benchmark yields no matches. Other columns are ignored.
    """
    with temporary_folder(docs.sparkSession) as folder:
        index = PhraseIndex.build(docs, f"{folder}/index")
        matches = index.search(benchmark, window=window, slop=slop)
        return materialize(summarise_matches(index, matches))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns.

    Edge cases are handled as in `measure_contamination`, so rows without words are always kept.
    """
    with temporary_folder(docs.sparkSession) as folder:
        index = PhraseIndex.build(docs, f"{folder}/index")
        matches = index.search(benchmark, window=window, slop=slop)
        contaminated_keys = materialize(matches.select("key").distinct())
    return join_on_document_key(docs, contaminated_keys, "anti")


def summarise_matches(index: PhraseIndex, matches: DataFrame) -> DataFrame:
    """Aggregate matches into one row per indexed document.

    The columns are ``doc_id``, ``n_words``, ``spans`` (word ranges that match exactly), ``n_hit``
    (number of words covered by those spans), ``item_ids`` (items that match exactly) and
    ``near_item_ids`` (items that match only with gaps). The arrays are sorted, and are empty for a
    document with no matches.
    """
    is_exact = F.col("exact")

    def collect_sorted_set(value: Column, condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, value)))

    per_document = matches.groupBy("key").agg(
        collect_sorted_set(F.struct("start", "end"), is_exact).alias("spans"),
        collect_sorted_set(F.col("item_id"), is_exact).alias("item_ids"),
        collect_sorted_set(F.col("item_id"), ~is_exact).alias("near"),
    )
    spans, item_ids, near_ids = (
        F.coalesce(name, F.array()) for name in ("spans", "item_ids", "near")
    )
    return (
        index.documents()
        .join(per_document, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            spans.alias("spans"),
            _count_covered_words(spans).alias("n_hit"),
            item_ids.alias("item_ids"),
            F.array_except(near_ids, item_ids).alias("near_item_ids"),
        )
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(sorted_spans, make_state(F.lit(0), F.lit(0)), add_span)["words"]
