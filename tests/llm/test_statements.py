"""Check that each corpus query with a reference SQL statement returns the same result as that statement."""

import pytest

from ratemill.llm import queries
from ratemill.queries.statements import build_statement
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample),
        sample,
        build_statement(name, queries.SQL_FOLDER),
    )
