"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights are bucketed by the longest context seen in training and the log2 bin of that context's count.
They are fitted by expectation-maximisation on leave-one-out counts: each training document in turn is removed
from the counts and predicted from all the others.

The counts cover every n-gram of every training document, without pruning, and are never collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, struct

from ratemill.llm.arrays import Lists
from ratemill.llm.counting import (
    Block,
    aggregate_corpus_counts,
    map_with_totals,
    tokenize_into_blocks,
)
from ratemill.llm.frames import releasing_shuffles, materialize
from ratemill.llm.words import ngram_hashes, lag_within_text

MAX_ORDER = 4
EM_ITERATIONS = 60

# Additive smoothing pseudocount for the unigram baseline.
BASE_SMOOTHING = 0.1

_END_OF_TEXT = np.uint64(2)
_N_LOG2_BINS = 64
_ZERO_PROBABILITY_BIN = _N_LOG2_BINS - 1

_CELL_COUNT_SCHEMA = pa.schema([("cell", pa.int64()), ("n_tokens", pa.int64())])
_SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("train_tokens", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class _TrainingSize:
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    documents: DataFrame, is_training: Column, order: int = 3, leave_out: bool = False
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Text is split on whitespace, with only A-Z lowercased, and an end-of-text token is appended. N-grams are
    identified by 64-bit hashes. Returns one row per input row:

    ``doc_id``, ``held_out``   the document id, and whether the document was excluded from training
    ``n_tokens``, ``n_known``  its token count, and how many of those tokens are in the training vocabulary
    ``train_tokens``           the total token count of the training documents
    ``base_score``             its log10 probability under a unigram model with additive smoothing
    ``score``, ``perplexity``  its log10 probability under the interpolated model, and the per-token perplexity

    Scores of training documents are optimistically biased. With ``leave_out``, each training document's ``score``
    is computed from leave-one-out counts, which makes it comparable with the scores of held-out documents.

    Null text is treated as empty and has only the end-of-text token. A null ``is_training`` is treated as false.
    Duplicate rows are counted and scored separately. With no training documents, every score is 0. Other columns
    are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    training_flag = coalesce(is_training, lit(False)).alias("training")
    blocks = materialize(
        tokenize_into_blocks(
            documents, struct(col("doc_id").cast("long").alias("doc_id"), training_flag)
        )
    )

    # Materialize one order at a time so that only one of these shuffles is on disk at once.
    ngram_counts = [
        materialize(
            aggregate_corpus_counts(blocks, lambda block, n=n: _count_ngrams(block, n))
        )
        for n in range(1, order + 1)
    ]
    train_size = _compute_training_size(blocks, ngram_counts[0])
    weights = _fit_interpolation_weights(blocks, ngram_counts, train_size)

    def score_block(block: Block, totals: list[np.ndarray]) -> dict:
        tokens = _Tokens.of(block)
        counts = [total[tokens.ngrams(n)[1]] for n, total in enumerate(totals, 1)]
        buckets, estimates = (
            tokens.deleted_estimates(totals, train_size)
            if leave_out
            else tokens.estimates(counts, train_size)
        )
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        baseline_probs = (counts[0] + BASE_SMOOTHING) / (
            train_size.tokens + BASE_SMOOTHING * (train_size.vocabulary + 1)
        )
        return {
            "doc_id": block.labels.field("doc_id"),
            "held_out": ~tokens.training,
            "n_tokens": tokens.texts.lengths,
            "n_known": tokens.texts.sums(counts[0] > 0),
            "train_tokens": np.full(len(tokens.texts), train_size.tokens),
            "base_score": tokens.texts.sums(np.log10(baseline_probs)),
            "score": tokens.texts.sums(np.log10(interpolated_probs)),
        }

    scores = map_with_totals(blocks, ngram_counts, score_block, _SCORE_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a block's documents, with a mask that marks the training documents."""

    texts: Lists
    training: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Tokens":
        words = block.words
        terminated = np.insert(words.values, words.offsets[1:], _END_OF_TEXT)
        is_training = block.labels.field("training").to_numpy(zero_copy_only=False)
        return cls(
            Lists(terminated, words.offsets + np.arange(len(words) + 1)), is_training
        )

    def per_token(self, document_values: np.ndarray) -> np.ndarray:
        return np.repeat(document_values, self.texts.lengths)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct n-gram hashes and the index of the n-gram that ends at each token."""
        return np.unique(ngram_hashes(self.texts, order), return_inverse=True)

    def estimates(
        self, counts: list[np.ndarray], train_size: _TrainingSize, deleted: bool = False
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its probability under the uniform distribution and each n-gram order.

        Every token except the last has a successor, so a context's count equals the count of the lower-order
        n-gram that ends at the previous token.
        """
        is_left_out = self.training & deleted
        context_counts = self.per_token(
            train_size.tokens - is_left_out * self.texts.lengths
        )
        buckets = np.where(context_counts > 0, _N_LOG2_BINS, 0)
        estimates = [
            np.full(len(context_counts), 1 / (train_size.vocabulary + 1)),
            counts[0] / np.maximum(context_counts, 1),
        ]
        for order, (lower_order_count, count) in enumerate(zip(counts, counts[1:]), 2):
            context_counts = lag_within_text(
                lower_order_count, self.texts, train_size.documents - is_left_out
            )
            buckets = np.where(
                context_counts > 0,
                order * _N_LOG2_BINS + np.frexp(context_counts)[1],
                buckets,
            )
            estimates.append(count / np.maximum(context_counts, 1))
        return buckets, estimates

    def deleted_estimates(
        self, totals: list[np.ndarray], train_size: _TrainingSize
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Like :meth:`estimates`, but leave-one-out: each training document's own counts are subtracted first."""
        doc_indices = self.texts.owners()
        is_training_token = self.per_token(self.training)
        counts = []
        for order, total in enumerate(totals, 1):
            ngram_ids = self.ngrams(order)[1]
            _, doc_ngram_ids, doc_ngram_counts = np.unique(
                doc_indices * len(total) + ngram_ids,
                return_inverse=True,
                return_counts=True,
            )
            counts.append(
                total[ngram_ids] - is_training_token * doc_ngram_counts[doc_ngram_ids]
            )
        return self.estimates(counts, train_size, deleted=True)


def _count_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens.of(block)
    keys, ngram_ids = tokens.ngrams(order)
    return keys, np.bincount(
        ngram_ids[tokens.per_token(tokens.training)], minlength=len(keys)
    )


def _compute_training_size(
    blocks: DataFrame, unigram_counts: DataFrame
) -> _TrainingSize:
    training_docs = blocks.select(inline(arrays_zip("labels", "lengths"))).filter(
        "labels.training"
    )
    n_documents, n_tokens = training_docs.agg(
        F.count("*"), F.sum(col("lengths") + 1)
    ).first()
    return _TrainingSize(
        n_documents,
        n_tokens or 0,
        unigram_counts.agg(F.sum("n_counted")).first()[0] or 0,
    )


def _fit_interpolation_weights(
    blocks: DataFrame, ngram_counts: list[DataFrame], train_size: _TrainingSize
) -> np.ndarray:
    """Fit the mixture weights, indexed by ``[order, bucket]``.

    A single pass builds a fixed-size histogram of the training tokens, keyed by bucket and by the log2 bin of each
    order's leave-one-out estimate. EM then iterates over the non-empty cells, whose number is bounded regardless
    of corpus size.
    """
    order = len(ngram_counts)
    grid_shape = ((order + 1) * _N_LOG2_BINS, *[_N_LOG2_BINS] * order)

    def count_cells(block: Block, totals: list[np.ndarray]) -> dict:
        tokens = _Tokens.of(block)
        buckets, estimates = tokens.deleted_estimates(totals, train_size)
        log2_bins = [
            np.rint(-np.log2(np.maximum(p, 2.0**-_ZERO_PROBABILITY_BIN))).astype(
                np.int8
            )
            for p in estimates[1:]
        ]
        cells = np.ravel_multi_index((buckets, *log2_bins), grid_shape)[
            tokens.per_token(tokens.training)
        ]
        return dict(zip(_CELL_COUNT_SCHEMA.names, np.unique(cells, return_counts=True)))

    partial_counts = map_with_totals(
        blocks, ngram_counts, count_cells, _CELL_COUNT_SCHEMA
    )
    with releasing_shuffles(blocks.sparkSession):
        histogram = (
            partial_counts.groupBy("cell")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .toArrow()
            .sort_by("cell")
        )
    buckets, *log2_bins = np.unravel_index(histogram["cell"].to_numpy(), grid_shape)
    uniform = np.full(len(buckets), 1 / (train_size.vocabulary + 1))
    estimates = np.array(
        [
            uniform,
            *(
                np.where(bins < _ZERO_PROBABILITY_BIN, 0.5**bins, 0)
                for bins in log2_bins
            ),
        ]
    )
    component_mask = (
        np.arange(order + 1)[:, None] <= np.arange(grid_shape[0]) // _N_LOG2_BINS
    )
    return fit_mixture_weights(
        buckets, estimates, histogram["n_tokens"].to_numpy(), component_mask
    )


def fit_mixture_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    counts: np.ndarray,
    component_mask: np.ndarray,
) -> np.ndarray:
    """Fit mixture weights, indexed by ``[component, bucket]``, with expectation-maximisation.

    ``counts[i]`` events in bucket ``buckets[i]`` have the component probabilities ``estimates[:, i]``. Each
    component enabled in ``component_mask`` gets a pseudocount of one, so its weight never drops to zero and an
    empty bucket weights its enabled components equally.
    """
    weights = component_mask / component_mask.sum(axis=0)
    for _ in range(EM_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected_counts = component_mask + np.array(
            [
                np.bincount(buckets, row, component_mask.shape[1])
                for row in responsibilities
            ]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights
