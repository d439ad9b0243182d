import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from ratemill.functions import changes, dates, locations
from ratemill.functions.documents import (
    json_number,
    json_type,
    is_success_response,
    with_parsed_json,
)
from tests.builders import rows_of
from tests.hostile import JSON_MUTATIONS


def evaluate(spark, values, data_type, expression, prepare=lambda df: df):
    """Load ``values`` into column ``x`` and return the result of ``expression`` for each, in order."""
    df = prepare(
        spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    )
    return [result for _, result in rows_of(df.select("position", expression))]


def evaluate_on_documents(spark, texts, expression):
    return evaluate(
        spark, texts, "string", expression, lambda df: with_parsed_json(df, "x")
    )


def is_strict_json(text: str) -> bool:
    def reject(_):
        raise ValueError

    def reject_duplicate_keys(pairs):
        return reject(pairs) if len(dict(pairs)) < len(pairs) else None

    try:
        json.loads(text, parse_constant=reject, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return False
    return True


def test_edge_case_texts_parse_iff_strict_json(spark):
    texts = [mutation.replace("OBJECT", '{"a": [1]}') for mutation in JSON_MUTATIONS]
    assert evaluate_on_documents(spark, texts, isnotnull("document")) == [
        is_strict_json(text) for text in texts
    ]


JSON_FRAGMENTS = [
    *'[]{},:" \n\\01-.e',
    '"a"',
    '"a":1',
    "[1]",
    "{}",
    "null",
    "true",
    "NaN",
    "'a'",
    "\x00",
]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join),
        min_size=200,
        max_size=200,
    )
)
def test_random_texts_parse_iff_strict_json(spark, texts):
    assert evaluate_on_documents(spark, texts, isnotnull("document")) == [
        is_strict_json(text) for text in texts
    ]


def test_success_requires_top_level_boolean_true(spark):
    texts = [
        '{"success":true}',
        '{"success":"true"}',
        '{"success":1}',
        '{"a":{"success":true}}',
        "true",
        None,
    ]
    assert (
        evaluate_on_documents(spark, texts, is_success_response("document"))
        == [True] + [False] * 5
    )


def test_json_types_and_numbers(spark):
    texts = ["1", "1.5", "2e-3", '"7"', "true", "null", "[1]", "{}"]
    expected_types = ["number"] * 3 + ["string", "boolean", "null", "array", "object"]
    assert evaluate_on_documents(spark, texts, json_type("document")) == expected_types
    assert (
        evaluate_on_documents(spark, texts, json_number("document"))
        == [1.0, 1.5, 0.002] + [None] * 5
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-6",
        "2025",
        "2025-01-06\n",
        "2025-01-06 ",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(spark, texts, "string", dates.parse_date("x"))
        == ["2024-02-29"] + [None] * 7
    )


def test_extracts_date_from_landing_path(spark):
    paths = [
        "a b/2025-01-06.json",
        "2025-01-06.json",
        "/2025-01-06.json",
        "a/b/2025-01-06.json",
        "a/2025-01-06.JSON",
    ]
    assert (
        evaluate(spark, paths, "string", locations.extract_file_date("x"))
        == ["2025-01-06"] + [None] * 4
    )


def test_round_measure_rounds_half_away_from_zero(spark):
    values = [1.005, -1.005, 0.125, 2.5e-7, -0.001, 1e15 + 0.25, None]
    expected = [1.01, -1.01, 0.13, 0.0, 0.0, 1e15 + 0.25, None]
    assert list(
        map(repr, evaluate(spark, values, "double", changes.round_measure("x")))
    ) == list(map(repr, expected))


def test_round_measure_matches_spark_round_across_magnitudes(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 17) for _ in range(5000)]
    values += [round(value, 3) for value in values]
    assert all(
        evaluate(spark, values, "double", changes.round_measure("x") == F.round("x", 2))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("diff_values", [-25.0, -5.0]),
        ("percent_diff_values", [None, -25.0]),
        ("percent_change", [None, 25.0]),
    ],
)
def test_diff_functions_match_in_python_and_sql(spark, name, expected):
    changes.register_sql_functions(spark)
    assert (
        evaluate(spark, [0.0, 20.0], "double", getattr(changes, name)("x", lit(25)))
        == expected
    )
    assert evaluate(spark, [0.0, 20.0], "double", expr(f"{name}(x, 25)")) == expected


def test_diff_values_with_one_argument_returns_the_value(spark):
    changes.register_sql_functions(spark)
    assert evaluate(
        spark, [3.0], "double", changes.diff_values("x") + expr("diff_values(x)")
    ) == [6.0]
