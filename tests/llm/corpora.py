"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_NAMES = "doc row block salt bytes words lot size rank partition node text_key offset n count address".split()

_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names could collide with internal ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CLASHING_NAMES}
    )


def to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Build documents covering null and blank texts, a very long word, duplicate rows, and null or duplicate IDs."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two words",
        "ÉCOLE école Straße 語 🙂 x",
        "x" * 700,
        "\x00 \x00",
    ]
    unique_id_rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 100, "this row is there twice over")
    bad_id_rows = [
        (first_id + 100, "same id, another text"),
        (None, "no id at all here"),
        (None, None),
    ]
    return [*unique_id_rows, duplicate_row, duplicate_row, *bad_id_rows]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
