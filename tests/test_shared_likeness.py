from cowatch.plans import users
from tests.support import assert_rows_equal, to_sorted_tuples


def test_column_sharing_preserves_diversified_recommendations(spark, odd, request):
    expected = to_sorted_tuples(users.diversified_top_ten(spark, odd))
    request.getfixturevalue("in_circles")
    assert_rows_equal(users.diversified_top_ten(spark, odd), expected)
