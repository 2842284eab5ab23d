from cowatch.operators import joins, products
from cowatch.plans import histories, histories_sql
from tests.support import assert_matches_sql


def test_splitting_wide_rows_preserves_explanations(spark, odd, monkeypatch):
    monkeypatch.setattr(products, "MOST_CELLS_PER_ROW", 20)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    assert_matches_sql(
        histories.explain_recommendations(spark, odd),
        histories_sql.EXPLAIN_RECOMMENDATIONS,
        odd,
    )
