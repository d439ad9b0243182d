import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session", autouse=True)
def warm_arrow() -> None:
    """Warm up PyArrow: its first array imports pandas, which would exceed the Hypothesis per-example deadline."""
    pa.array([""])


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[tuple]:
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
