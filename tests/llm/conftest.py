"""Shared fixtures for the corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Create a directory of the sample documents and benchmark, with edge-case rows appended."""
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0)], 1)
        ],
        "benchmark": [
            {"item_id": 1000 + n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    tables_dir = tmp_path_factory.mktemp("corpus")
    for name, records in edge_case_rows.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(records, sample.schema)]
        )
        pq.write_table(combined, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str | None]:
    """Map each document ID in ``corpus_dir`` to its text."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
