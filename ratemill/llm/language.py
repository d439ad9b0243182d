"""Language identification for whole texts and for the spans of mixed-language texts.

A word's script restricts its candidates to the languages that use that script. A naive Bayes model over character
n-grams scores the word for each candidate. Viterbi decoding then labels the words of the whole text with a penalty
for each language switch, so that a foreign sentence starts a new span but a single loanword does not.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ratemill.llm.arrays import Lists, mix, slices_by_size
from ratemill.llm.scripts import N_SCRIPTS, ScriptWords, build_script_table
from ratemill.llm.viterbi import viterbi_decode_spans
from ratemill.llm.words import ngram_hashes
from ratemill.sizing import MEGABYTE

UNDETERMINED = "und"

# These limits cap the size of the broadcast model: two bytes per language and feature, so at most 64 MB.
MAX_LANGUAGES = 256
N_FEATURES = 2**17

# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_SHARE = 0.01

_NGRAM_ORDERS = (1, 2, 3, 4)
_SMOOTHING_WEIGHT = 0.01
_UNITS_PER_NAT = 64
_MAX_WORD_NATS = 6
_EXCLUDED_SCORE = -(2**24)
_WORKING_BYTES = 4 * MEGABYTE

_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its ``languages``, their per-feature ``log_likelihoods`` and their script mask ``writes``."""

    languages: list[str]
    log_likelihoods: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_per_language: int = 20_000
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of rows labelled with ``lang``. Rows with a null in either column are skipped.

        A language with more than ``sample_per_language`` rows is downsampled to about that many by text hash.
        Duplicate rows are counted separately. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        rows = labelled.select("text", "lang").where(col("lang").isNotNull())
        row_counts = dict(
            rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages to learn")
        languages = sorted(row_counts)
        counts = np.zeros((len(languages), N_FEATURES + N_SCRIPTS))
        if languages:
            label = array_position(lit(languages), col("lang")).cast("int") - 1
            row_count = get(
                lit([row_counts[language] for language in languages]), label
            )
            sample = rows.where(pmod(xxhash64("text"), row_count) < sample_per_language)
            sparse_counts = _count_features(sample.select("text", label.alias("label")))
            counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts[
                "n"
            ].to_numpy()

        ngram_counts, script_counts = np.hsplit(counts, [N_FEATURES])
        ngram_probs = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        # A word's n-grams overlap, so average over the orders to avoid counting the same evidence repeatedly.
        log_probs = np.log(
            (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT / N_FEATURES
        ) / len(_NGRAM_ORDERS)
        uses_script = script_counts >= np.maximum(
            MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True), 1
        )
        return cls(
            languages, np.rint(log_probs * _UNITS_PER_NAT).astype(np.int16), uses_script
        )

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a prediction struct for each text, penalizing each language switch by ``switch_penalty`` nats.

        ``spans``  the segments with a single ``lang``, from ``start`` to ``end`` (exclusive) in code points
        ``lang``   the language whose spans contain the most letters, with ties broken alphabetically
        ``score``  the fraction of letters in that language, each weighted by the confidence of its span

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
        Letters in a script that no trained language uses do not contribute to any score.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        penalty = round(switch_penalty * _UNITS_PER_NAT)
        batch_bytes = _WORKING_BYTES // max(len(self.languages), 4)

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            script_table = build_script_table()
            for texts in batches:
                chunks = (
                    ScriptWords.of(texts[text_slice], script_table)
                    for text_slice in slices_by_size(texts, batch_bytes)
                )
                yield pa.concat_arrays(
                    [broadcast_model.value._judge(words, penalty) for words in chunks]
                )

        return identify_language(text)

    def _word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return log-likelihoods relative to each word's best candidate, indexed by ``[language, distinct word]``."""
        letters, features = _extract_ngram_features(words.spellings)
        raw_scores = np.array(
            [
                letters.sums(row[features].sum(axis=0, dtype=np.int32))
                for row in self.log_likelihoods
            ]
        )
        is_candidate = self.writes[:, words.scripts]
        best_scores = np.where(is_candidate, raw_scores, raw_scores.min(axis=0)).max(
            axis=0
        )
        scores = np.where(
            is_candidate,
            np.maximum(raw_scores - best_scores, -_MAX_WORD_NATS * _UNITS_PER_NAT),
            _EXCLUDED_SCORE,
        )
        return np.ascontiguousarray(scores * is_candidate.any(axis=0), np.int32)

    def _judge(self, words: ScriptWords, penalty: int) -> pa.StructArray:
        n_texts = len(words.texts)
        n_languages = len(self.languages)
        word_ids = words.texts.values
        if not n_languages or not len(word_ids):
            return pa.array([(UNDETERMINED, 0.0, [])] * n_texts, _PREDICTION_TYPE)
        scores = self._word_scores(words)
        span_starts, labels = viterbi_decode_spans(scores, words.texts, penalty)
        spans = Lists(word_ids, np.append(span_starts, len(word_ids)))
        labels_by_text = Lists(
            labels, np.searchsorted(span_starts, words.texts.offsets)
        )

        span_scores = (
            np.array([spans.sums(row[word_ids]) for row in scores]) / _UNITS_PER_NAT
        )
        likelihoods = np.exp(span_scores - span_scores.max(axis=0))
        confidence = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(
            axis=0
        )
        word_lengths = words.spellings.lengths
        n_supported_letters = spans.sums(
            (word_lengths * self.writes.any(axis=0)[words.scripts])[word_ids]
        )
        letter_counts, weighted_counts = np.zeros((2, n_texts, n_languages))
        np.add.at(letter_counts, (labels_by_text.owners(), labels), n_supported_letters)
        np.add.at(
            weighted_counts,
            (labels_by_text.owners(), labels),
            n_supported_letters * confidence,
        )
        best_labels = letter_counts.argmax(axis=1)

        language_codes = pa.array([*self.languages, UNDETERMINED])
        span_fields = [
            words.starts[span_starts],
            words.ends[spans.offsets[1:] - 1],
            language_codes.take(labels),
        ]
        fields = [
            language_codes.take(
                np.where(words.texts.lengths > 0, best_labels, n_languages)
            ),
            weighted_counts[np.arange(n_texts), best_labels]
            / np.maximum(words.texts.sums(word_lengths[word_ids]), 1),
            pa.ListArray.from_arrays(
                labels_by_text.offsets,
                pa.StructArray.from_arrays(span_fields, fields=list(_SPAN_TYPE)),
            ),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the documents whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. All columns are preserved.
    """
    allowed_languages = lit(
        list(identifier.languages if languages is None else languages)
    ).cast("array<string>")
    prediction = identifier.identify("text")
    return documents.where(
        array_contains(allowed_languages, prediction["lang"])
        & (prediction["score"] >= min_score)
    )


def _extract_ngram_features(spellings: Lists) -> tuple[Lists, np.ndarray]:
    """Return each word's hashed letters with an end-of-word marker, and their n-gram feature indices.

    Features are indexed by ``[order, letter]``, where ``letter`` is the position at which the n-gram ends.
    """
    terminated = np.insert(spellings.values, spellings.offsets[1:], ord(" "))
    letters = Lists(mix(terminated), spellings.offsets + np.arange(len(spellings) + 1))
    return letters, np.array(
        [ngram_hashes(letters, order) & (N_FEATURES - 1) for order in _NGRAM_ORDERS],
        np.int64,
    )


def _count_features(sample: DataFrame) -> pa.Table:
    """Count n-gram features and scripts per language.

    ``cell`` is a flat index into a matrix with one row per language: n-gram features first, then scripts.
    """
    n_columns = N_FEATURES + N_SCRIPTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_table = build_script_table()
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                texts = batch["text"].filter(labels == label)
                counts = np.zeros(n_columns)
                for text_slice in slices_by_size(texts, _WORKING_BYTES // 4):
                    words = ScriptWords.of(texts[text_slice], script_table)
                    word_counts = np.bincount(
                        words.texts.values, minlength=len(words.spellings)
                    )
                    letters, features = _extract_ngram_features(words.spellings)
                    counts += sum(
                        np.bincount(
                            row, np.repeat(word_counts, letters.lengths), n_columns
                        )
                        for row in features
                    )
                    counts[N_FEATURES:] += np.bincount(
                        words.scripts, word_counts, N_SCRIPTS
                    )
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": nonzero + int(label) * n_columns,
                        "n": counts[nonzero].astype(np.int64),
                    }
                )

    return (
        sample.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
