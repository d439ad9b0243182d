import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ratemill.llm import counting
from ratemill.llm.frames import materialize
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    random_text,
    table,
    words_of,
)

TOTALS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("totals", pa.list_(pa.int64()))])


@pytest.mark.parametrize(
    "max_fan_out",
    [counting.MAX_FAN_OUT, 5, 3],
    ids=["direct", "relayed", "relayed_twice"],
)
def test_word_totals_are_correct_at_any_aggregation_tree_depth(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(counting, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(counting, "BLOCK_BYTES", 1000)
    rng = random.Random(1)
    documents = [
        *((n, "the " * 20 + random_text(rng, 40, 300)) for n in range(200)),
        *make_edge_case_documents(200),
    ]

    def count_words(block: counting.Block) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(block.words.values, return_counts=True)

    def look_up_totals(block: counting.Block, totals: list[np.ndarray]) -> dict:
        word_totals = totals[0][np.unique(block.words.values, return_inverse=True)[1]]
        return {
            "doc_id": block.labels.field("doc_id"),
            "totals": np.split(word_totals, block.words.offsets[1:-1]),
        }

    blocks_df = materialize(
        counting.tokenize_into_blocks(table(spark, documents), struct("doc_id"))
    )
    totals_df = materialize(counting.aggregate_corpus_counts(blocks_df, count_words))
    actual = counting.map_with_totals(
        blocks_df, [totals_df], look_up_totals, TOTALS_SCHEMA
    ).collect()

    word_counts = Counter(word for _, text in documents for word in words_of(text))
    expected = [
        (doc_id, *map(word_counts.get, words_of(text))) for doc_id, text in documents
    ]
    assert to_multiset((row.doc_id, *row.totals) for row in actual) == to_multiset(
        expected
    )
    assert totals_df.agg(F.sum("n_counted")).first()[0] == len(word_counts)
