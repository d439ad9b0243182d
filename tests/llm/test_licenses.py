import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratemill.llm import queries
from ratemill.llm.alignment import GAP, MATCH, MISMATCH, banded_local_alignment
from ratemill.llm.license_templates import COMMON_TEMPLATES, Template
from ratemill.llm.licenses import WINNOW_WINDOW, scan_licenses, winnow
from tests.llm.corpora import make_edge_case_documents, random_text, table, words_of


def scan(spark, texts: list, templates=COMMON_TEMPLATES) -> list[list[tuple]]:
    rows = sorted(scan_licenses(table(spark, enumerate(texts)), templates).collect())
    return [
        [
            (m.license, m.coverage, row.text[m.start : m.end])
            for m in row.license_matches
        ]
        for row in rows
    ]


@given(
    st.text("abc", max_size=12),
    st.text("abc", max_size=20),
    st.integers(-12, 12),
    st.integers(0, 32),
)
def test_banded_alignment_score_matches_reference_within_band(
    template, text, low, width
):
    scores = {}
    for i, word in enumerate(template):
        for j in range(max(i + low, 0), min(i + low + width + 1, len(text))):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if word == text[j] else MISMATCH
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) + GAP,
                scores.get((i, j - 1), 0) + GAP,
            )
    assert banded_local_alignment(template, text, low, low + width).score == max(
        scores.values(), default=0
    )


@given(st.lists(st.integers(0, 1000), min_size=1))
def test_winnowing_selects_a_fingerprint_from_every_window(hashes):
    fingerprints = set(winnow(np.array(hashes)))
    assert all(
        fingerprints & set(hashes[i : i + WINNOW_WINDOW])
        for i in range(max(len(hashes) - WINNOW_WINDOW + 1, 1))
    )


def test_each_common_template_matches_only_its_own_license(spark):
    results = scan(
        spark,
        [f"Préambule 🙂\n# {template.text.upper()} …" for template in COMMON_TEMPLATES],
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(t.license, 1.0)] for t in COMMON_TEMPLATES
    ]


def test_coverage_and_span_of_modified_texts(spark):
    words = [f"clause{n}" for n in range(100)]
    modified = " ".join(
        [
            *words[:20],
            *["added"] * 12,
            *words[20:50],
            "changed",
            *words[51:70],
            *words[79:],
        ]
    )
    full_text = " ".join(words)
    filler = random_text(random.Random(1), 100_000)
    texts = [
        f"é🙂 {filler} ({modified}).",
        " ".join(words[:79]),
        f"{full_text}; {full_text}",
        " ".join(reversed(words)),
    ]
    assert scan(spark, texts, [Template("X", full_text)]) == [
        [("X", 0.9, modified)],
        [],
        [("X", 1.0, full_text)] * 2,
        [],
    ]


@pytest.mark.parametrize(
    "name, ending",
    [
        ("MIT", "DEALINGS IN THE SOFTWARE"),
        ("BSD-2-Clause", "SUCH DAMAGE"),
        ("BSD-3-Clause", "SUCH DAMAGE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
    ],
)
def test_span_and_coverage_include_warranty_disclaimer(spark, name, ending):
    full_text = " ".join(
        next(t.text for t in COMMON_TEMPLATES if t.license == name).split()
    ).rstrip(".")
    # The modified and truncated licenses are synthetic test data.
    modified = full_text.replace("IN NO EVENT", "IN EVERY EVENT")
    grant, disclaimer = re.split(r"\. (?=TH\w+ SOFTWARE IS PROVIDED)", full_text)
    n_words, n_grant_words = (
        len(re.findall(r"\w+", text)) for text in (full_text, grant)
    )
    assert full_text.endswith(ending)
    assert scan(
        spark,
        [
            f"Before. {text}. After."
            for text in (full_text, modified, grant, disclaimer)
        ],
    ) == [
        [(name, 1.0, full_text)],
        [(name, (n_words - 1) / n_words, modified)],
        [(name, n_grant_words / n_words, grant)],
        [],
    ]


def test_notices_require_full_match_and_can_be_adjacent(spark):
    texts = [
        "CC BY-XY 4.0",
        "all human rights reserved",
        "All rights reserved. all rights reserved, CC BY-NC 4.0",
    ]
    spans = [[text for _, _, text in matches] for matches in scan(spark, texts)]
    assert spans == [
        [],
        [],
        ["All rights reserved", "all rights reserved", "CC BY-NC 4.0"],
    ]


def test_edge_case_rows_and_empty_inputs(spark):
    documents = table(spark, make_edge_case_documents(1)).withColumn(
        "licenses", lit("old")
    )
    assert [row.licenses for row in scan_licenses(documents).collect()] == [[]] * len(
        make_edge_case_documents(1)
    )
    assert scan(spark, []) == [] and scan(spark, ["All rights reserved"], []) == [[]]
    with pytest.raises(ValueError):
        scan_licenses(documents, [Template("X", "too short")])


def test_declared_licenses_query_matches_substring_search(
    spark, sample, sample_documents
):
    def normalize(text: str) -> str:
        return f" {' '.join(words_of(text, r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))} "

    notices = {
        normalize(template.text): template.license for template in COMMON_TEMPLATES
    }
    texts = {doc_id: normalize(text) for doc_id, text in sample_documents}
    expected = {
        doc_id: ",".join(sorted({notices[n] for n in notices if n in text}))
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.declared_licenses(spark, sample)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
