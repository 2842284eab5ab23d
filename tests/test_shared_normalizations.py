from cowatch.plans import histories, histories_sql
from tests.support import assert_matches_sql


def test_column_sharing_preserves_scores_for_both_normalizations(
    spark, odd, in_circles
):
    assert_matches_sql(
        histories.compare_normalizations(spark, odd),
        histories_sql.COMPARE_NORMALIZATIONS,
        odd,
    )
