"""Tests that materialized intermediate results, ranks and scores are deterministic across task retries."""

from cowatch.plans import histories, users
from tests.lost_tasks import assert_survives_task_failures


def test_ranks_and_scores_survive_task_failures(odd):
    assert_survives_task_failures(
        [histories.rank_all_items_for_history, users.score_all_users], odd
    )
