import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.rows import read_rows


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files.", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(season, tmp_path_factory):
    """Copy the input corpus, adding edge-case texts, null sources and invalid embeddings."""
    folder = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": 1_000_000 + i, "text": text, "source": None if i % 2 else "src1"}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            {"vec_id": 1_000_000 + 50 * i, "embedding": suffix and [0.5] * 63 + suffix}
            for i, suffix in enumerate(
                [None, [None], [float("nan")], [float("inf")], [0.0], [0.0]]
            )
        ],
        "labels": [{"doc_id": 1_000_000}, {"doc_id": -5, "toxic": 1}],
        "benchmark": [
            {"item_id": 1000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    for name, rows in extra_rows.items():
        schema = pq.read_schema(f"{season}/{name}.parquet")
        table = pa.Table.from_pylist(read_rows(season, name) + rows, schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(season, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{season}/{name}.parquet").empty_table()
        pq.write_table(empty_table, folder / f"{name}.parquet")
    return str(folder)
