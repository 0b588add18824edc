import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query", [queries.quality_rule_verdicts, queries.near_duplicate_components]
)
def test_queries_match_reference_sql(spark, data_root, query):
    expected_dtypes, expected_rows = run_reference_sql(
        query.__name__, f"{data_root}/sf0.01"
    )
    result = query(spark, f"{data_root}/sf0.01")
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)
