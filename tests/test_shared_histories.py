from cowatch.plans import histories, histories_sql
from tests.support import assert_matches_sql


def test_column_sharing_preserves_padded_recommendations(spark, odd, in_circles):
    assert_matches_sql(
        histories.recommend_for_histories(spark, odd),
        histories_sql.RECOMMEND_FOR_HISTORIES,
        odd,
    )
