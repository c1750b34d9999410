import os

import pyarrow.parquet as pq
import pytest

from ledgerstar.llm.packing import TOKENIZER_FILE

# Column names that the jobs use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "bits",
        "key",
        "document",
        "others",
        "lines",
        "hits",
        "text_hash",
        "draw",
        "piece",
        "length",
        "start",
    ),
    *(
        "score",
        "spans",
        "kept",
        "grade",
        "n_lines",
        "n_words",
        "offset",
        "found",
        "a.b",
    ),
]


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""

    def create_documents_df(rows):
        extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
        padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
        return spark.createDataFrame(
            padded_rows, f"doc_id long, text string, {extra_schema}"
        ).coalesce(3)

    return create_documents_df
