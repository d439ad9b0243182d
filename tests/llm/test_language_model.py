import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratemill.llm import counting, queries
from ratemill.llm.language_model import (
    EM_ITERATIONS,
    fit_mixture_weights,
    score_documents,
)
from tests.llm.corpora import make_edge_case_documents, random_text, table, words_of

START, END = " start", " end"


class ReferenceModel:
    """Pure-Python reference implementation of an n-gram model with deleted interpolation."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter(key for text in texts for key in self.events(text))
        self.n_types = len(
            {token for text in texts for token in [*words_of(text), END]}
        )
        held_out = defaultdict(Counter)
        for text in texts:
            for bucket, (uniform, *ngram_probs) in self.estimates(
                text, Counter(self.events(text))
            ):
                held_out[bucket][
                    uniform, *(p and 0.5 ** round(-math.log2(p)) for p in ngram_probs)
                ] += 1
        self.weights = {
            bucket: self.fit(histogram, bucket[0] + 1)
            for bucket, histogram in held_out.items()
        }

    def ngrams(self, text: str | None) -> list[list[tuple]]:
        tokens = [START] * self.order + words_of(text) + [END]
        ends = range(self.order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, self.order + 1)]
            for end in ends
        ]

    def events(self, text: str | None) -> list[tuple]:
        return [
            key
            for ngrams in self.ngrams(text)
            for ngram in ngrams
            for key in (ngram, (*ngram[:-1], None))
        ]

    def estimates(self, text: str | None, deleted: Counter):
        for ngrams in self.ngrams(text):
            bucket = (0, 0)
            estimates = [1 / (self.n_types + 1)]
            for ngram in ngrams:
                count, context_count = (
                    self.counts[key] - deleted[key]
                    for key in (ngram, (*ngram[:-1], None))
                )
                if context_count:
                    bucket = len(ngram), context_count.bit_length() * (len(ngram) > 1)
                    estimates.append(count / context_count)
            yield bucket, estimates

    @staticmethod
    def fit(histogram: Counter, n_components: int) -> list[float]:
        weights = [1 / n_components] * n_components
        for _ in range(EM_ITERATIONS):
            expected_counts = [1.0] * n_components
            for estimates, n in histogram.items():
                mixture_prob = math.sumprod(weights, estimates)
                expected_counts = [
                    total + n * w * p / mixture_prob
                    for total, w, p in zip(expected_counts, weights, estimates)
                ]
            weights = [total / sum(expected_counts) for total in expected_counts]
        return weights

    def score(self, text: str | None, leave_out: bool) -> float:
        estimates = self.estimates(
            text, Counter(self.events(text) if leave_out else [])
        )
        return sum(
            math.log10(math.sumprod(self.weights.get(b, [1 / len(p)] * len(p)), p))
            for b, p in estimates
        )


@pytest.mark.parametrize("order, leave_out", [(3, False), (2, True)])
def test_scores_match_reference_model(spark, monkeypatch, order, leave_out):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 1500)
    rng = random.Random(order)
    documents = [
        (n, random_text(rng, rng.randrange(60), rng.choice([3, 40]))) for n in range(70)
    ]
    documents += [(71, "again " * 20_000), *make_edge_case_documents(100)]
    train_mask = [doc_id is not None and doc_id % 5 > 0 for doc_id, _ in documents]
    model = ReferenceModel(
        [text for (_, text), is_training in zip(documents, train_mask) if is_training],
        order,
    )
    expected = sorted(
        (
            str(doc_id),
            len(words_of(text)) + 1,
            not is_training,
            model.score(text, leave_out and is_training),
        )
        for (doc_id, text), is_training in zip(documents, train_mask)
    )
    rows = score_documents(
        table(spark, documents), col("doc_id") % 5 > 0, order, leave_out
    ).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.held_out, row.score) for row in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.9, 0.1, 0.0], [0.0, 0.2, 0.8]])
    counts = 1e6 * (np.array([0.3, 0.7]) @ components)
    weights = fit_mixture_weights(
        np.zeros(3, int), components, counts, np.ones((2, 2), bool)
    )
    assert weights.T.ravel() == pytest.approx([0.3, 0.7, 0.5, 0.5], abs=1e-4)


def test_empty_training_set(spark):
    (row,) = score_documents(
        table(spark, [(1, "two words")]), lit(False), order=2
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(table(spark, []), lit(True), order=1).count() == 0


def test_query_reports_unigram_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample, sample_documents
):
    tokens = {doc_id: [*words_of(text), END] for doc_id, text in sample_documents}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.trigram_scores(spark, sample).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
        )
        smoothed_probs = [
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in token_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
    assert (
        statistics.median(row.score - row.base_score for row in rows if row.held_out)
        > 0
    )
