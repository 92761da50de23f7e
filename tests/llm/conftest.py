"""Fixtures for a corpus built from the smallest test tables plus edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import EDGE_CASE_DOCUMENTS, Document, given
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def corpus_rows() -> list[Document]:
    return [*given("documents", "doc_id", "text"), *EDGE_CASE_DOCUMENTS]


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a corpus directory holding `corpus_rows`. Edge-case rows are null in other columns."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "conversations"):
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        (corpus_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, corpus_dir / f"{name}.parquet" / "given.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCUMENTS
            ]
            path = corpus_dir / "documents.parquet" / "odd.parquet"
            pq.write_table(pa.Table.from_pylist(edge_case_rows, table.schema), path)
    return str(corpus_dir)
