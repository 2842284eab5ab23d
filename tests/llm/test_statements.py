"""Test the corpus queries against their reference SQL. The chat turns are synthetic."""

import pytest

from cowatch.llm import queries, queries_sql
from cowatch.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.corpus import EDGE_CASE_ROWS, DOCUMENTS_SCHEMA
from tests.support import assert_matches_sql, write_parquet

EDGE_CASE_TURNS = [
    (1, 0, "user", r"<turn> <\says> </turn>"),
    (1, 1, "assistant", "🙂 </turn>\n"),
    (1, 1, "assistant", "🙂 </turn>\n"),
    (1, None, "assistant", None),
    (2, 0, "user", "never answered"),
    (None, 3, None, "has no role"),
    (None, 4, "<says>", ""),
    (None, 5, "assistant", "fine"),
]
SQL_BY_QUERY = {
    queries.chat_examples: queries_sql.CHAT_EXAMPLES_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS_SQL,
}


@pytest.fixture
def odd_corpus(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        enumerate(text for _, text in EDGE_CASE_ROWS),
    )
    write_parquet(
        tmp_path / "conversations.parquet", CONVERSATIONS_SCHEMA, EDGE_CASE_TURNS
    )
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sample", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
