import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatlens.llm import frames


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def benchmark_items(corpus_dir) -> list[tuple]:
    return [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
