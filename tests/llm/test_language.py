import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm import queries
from ratemill.llm.arrays import Lists, lengths_to_offsets
from ratemill.llm.language import LanguageIdentifier, filter_by_language
from ratemill.llm.viterbi import viterbi_decode_spans
from tests.llm.corpora import table

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "ka": "ka ki ku ta to ri".split(),
    "lo": "lo el mé an ou se".split(),
    "ру": "ру да ни ко ве".split(),
}
PENALTIES = st.sampled_from([0, 5, 40, 3000])
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    return LanguageIdentifier.fit(
        table(spark, [*rows, (None, "ka"), ("unlabelled", None)], LABELLED_SCHEMA), 15
    )


def predict_languages(spark, identifier: LanguageIdentifier, texts: list) -> list:
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text").alias("verdict")
    )
    return [row.verdict for row in sorted(predictions_df.collect())]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 400), max_size=5),
    st.integers(1, 4),
    PENALTIES,
    st.integers(0, 99),
)
def test_viterbi_path_score_matches_reference_optimum(lengths, n_labels, penalty, seed):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-20, 1, (n_labels, 30), np.int32)
    sequences = Lists(rng.integers(0, 30, sum(lengths)), lengths_to_offsets(lengths))
    starts, labels = viterbi_decode_spans(scores, sequences, penalty)
    paths = Lists(
        np.repeat(labels, np.diff(starts, append=sum(lengths))), sequences.offsets
    )
    for index in range(len(lengths)):
        best_scores = np.zeros(n_labels)
        for symbol in sequences[index]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[:, symbol]
            )
        n_switches = np.count_nonzero(np.diff(paths[index]))
        assert (
            scores[paths[index], sequences[index]].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_foreign_sentences_start_new_spans_but_loanwords_do_not(spark, identifier):
    parts = [generate_text("ka", 30), generate_text("lo", 12), generate_text("ру", 1)]
    text = "🙂 " + ". ".join(parts)
    mixed, with_loanword = predict_languages(
        spark,
        identifier,
        [text, f"{parts[0]} {generate_text('lo', 1)} {parts[0].upper()}"],
    )
    assert [(text[span.start : span.end], span.lang) for span in mixed.spans] == list(
        zip(parts, SYLLABLES)
    )
    assert (mixed.lang, mixed.score) == ("ka", pytest.approx(30 / 43))
    assert ([span.lang for span in with_loanword.spans], with_loanword.score) == (
        ["ka"],
        pytest.approx(1),
    )


def test_edge_case_texts(spark, identifier):
    tied_text = f"{generate_text('lo', 20)} {generate_text('ka', 20)}"
    predictions = predict_languages(
        spark,
        identifier,
        [
            None,
            "",
            "12 ?! 🙂",
            "語語語",
            tied_text,
            tied_text,
            generate_text("lo", 200_000),
        ],
    )
    expected = [("und", 0)] * 3 + [("ka", 0), ("ka", 0.5), ("ka", 0.5), ("lo", 1)]
    assert [
        (prediction.lang, round(prediction.score, 3)) for prediction in predictions
    ] == expected


def test_empty_training_set_and_empty_input(spark, identifier):
    untrained = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert [
        prediction.lang for prediction in predict_languages(spark, untrained, ["words"])
    ] == ["und"]
    assert predict_languages(spark, identifier, []) == []


def test_filter_by_language_drops_rejected_documents(spark, identifier):
    trilingual_text = " ".join(generate_text(language, 10) for language in SYLLABLES)
    documents = table(
        spark,
        enumerate(
            [
                generate_text("ka", 9),
                generate_text("lo", 9),
                trilingual_text,
                "語語語",
                "123",
                None,
            ]
        ),
    )
    filtered_df = filter_by_language(documents, identifier)
    assert filtered_df.columns == documents.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(documents, identifier, languages=["lo"]).collect()
    ] == [1]


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels = queries.read_corpus_table(spark, sample, "documents").select(
        "doc_id", "lang"
    )
    rows = queries.predicted_languages(spark, sample).join(labels, "doc_id").collect()
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        statistics.mean(row.lang_pred == row.lang for row in rows if row.held_out)
        > 0.98
    )
