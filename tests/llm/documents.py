"""Small test corpora with edge-case rows. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder, frame

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnrsl")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "one"),
    (-5, "Two WORDS"),
    (None, "a row without an id"),
    (None, "another row that lacks one"),
    (None, None),
    (-6, "this row comes twice over"),
    (-6, "this row comes twice over"),
    (-7, "one id with two texts"),
    (-7, "and this is its second text"),
    (
        -8,
        "Ünïcödé é ΟΔΥΣΣΕΥΣ 日本語 🙂\xa0no break  \xa0x\x1c\x00 it's I'LL <|endoftext|>.",
    ),
    (-9, "a made-up credential: password = not-a-real-one"),
    (-(2**63), "line\nline\n\n \nline\r\nline #1 | a & b <c>\n\n"),
    (2**63 - 1, generate_text(0, 120_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], *conflicting_cols: str
) -> DataFrame:
    """Build a DataFrame of ID and text, plus columns whose names collide with operator columns."""
    docs_df = frame(spark, "doc_id long, text string", rows)
    extra_cols = [
        "key",
        "_key",
        "_fields",
        "row",
        "bytes",
        "count",
        "a.b",
        *conflicting_cols,
    ]
    return docs_df.withColumns({name: F.lit("extra") for name in extra_cols})


@cache
def given(table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in the smallest test dataset as tuples."""
    arrow_table = pq.read_table(
        f"{get_data_folder('sf0.001')}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
