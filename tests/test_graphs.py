from collections import Counter

import numpy as np
import pytest

from cowatch.operators import connectivity, graph
from cowatch.plans import graphs
from cowatch.sources.tables import USER_ITEM_SCHEMA
from tests.brute_force import Log, latest_ratings, read_rows
from tests.support import assert_rows_equal, make_df


def expected_random_walk(log: Log, start: np.ndarray, steps: int) -> list[float]:
    weights, scores = log.weights, start
    for _ in range(steps):
        scores = 0.15 * start + 0.85 * weights @ scores
    return scores.tolist()


def with_cluster_sizes(items: list[int], labels: list[int]) -> list[tuple]:
    sizes = Counter(labels)
    return [(item, label, sizes[label]) for item, label in zip(items, labels)]


def expected_propagated_labels(log: Log) -> list[int]:
    adjacency = log.common_users
    np.fill_diagonal(adjacency, 0)
    labels = np.arange(len(log.items))
    for _ in range(10):
        votes = adjacency @ np.eye(len(labels))[labels]
        labels = np.where(votes.any(axis=1), votes.argmax(axis=1), labels)
    return [log.items[label] for label in labels]


def test_pagerank_matches_twenty_dense_power_iterations(spark, data_dir):
    log = Log.of(data_dir, "interactions")
    expected = expected_random_walk(
        log, np.full(len(log.items), 1 / len(log.items)), 20
    )
    assert_rows_equal(graphs.item_pagerank(spark, data_dir), zip(log.items, expected))


def test_history_random_walk_restarts_at_liked_items_with_salted_keys(
    spark, odd, everything_is_hot
):
    log = Log.of(odd, "interactions")
    ratings = latest_ratings(read_rows(odd, "histories"))
    history = {
        item: rating or 0
        for (user, item), rating in ratings.items()
        if user == min(ratings)[0]
    }
    start = np.array([max(history.get(item, 0), 0) for item in log.items])
    expected = zip(
        log.items,
        expected_random_walk(log, start / start.sum(), 10),
        (item in history for item in log.items),
    )
    assert_rows_equal(graphs.history_random_walk(spark, odd), expected)


@pytest.mark.parametrize("owner", [31, 32], ids=["only unknown items", "only dislikes"])
def test_history_random_walk_is_empty_without_liked_items(spark, odd, owner):
    scores = graphs.history_random_walk(spark, odd, owner)
    assert scores.columns == ["item_id", "score", "seen"]
    assert scores.isEmpty()


def test_connected_components_match_transitive_closure(spark, data_dir):
    log = Log.of(data_dir, "ratings")
    reachability = log.common_users
    for _ in range(len(log.items).bit_length()):
        reachability = np.sign(reachability @ reachability)
    component_ids = [log.items[min_index] for min_index in reachability.argmax(axis=1)]
    assert_rows_equal(
        graphs.item_components(spark, data_dir),
        with_cluster_sizes(log.items, component_ids),
    )


def test_long_chain_spanning_many_blocks_is_one_component(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(connectivity, "BATCHES_PER_BLOCK", 2)
    chain = make_df(
        spark,
        USER_ITEM_SCHEMA,
        [(user, user + offset) for user in range(500) for offset in (0, 1)],
    )
    assert_rows_equal(
        graph.find_item_components(chain), [(item, 0, 501) for item in range(501)]
    )


def test_communities_match_weighted_label_propagation(spark, sample):
    log = Log.of(sample, "ratings")
    assert_rows_equal(
        graphs.item_communities(spark, sample),
        with_cluster_sizes(log.items, expected_propagated_labels(log)),
    )


def test_communities_handle_edge_case_rows_with_salted_keys(
    spark, odd, everything_is_hot
):
    log = Log.of(odd, "ratings")
    assert_rows_equal(
        graphs.item_communities(spark, odd),
        with_cluster_sizes(log.items, expected_propagated_labels(log)),
    )


def test_dense_core_matches_brute_force_k_core(spark, data_dir):
    core, previous_size = latest_ratings(read_rows(data_dir, "ratings")), None
    while previous_size != len(core):
        previous_size = len(core)
        user_degrees, item_degrees = Counter(user for user, _ in core), Counter(
            item for _, item in core
        )
        core = {
            (u, i): rating
            for (u, i), rating in core.items()
            if min(user_degrees[u], item_degrees[i]) >= 5
        }
    assert core
    assert_rows_equal(
        graphs.dense_rating_core(spark, data_dir),
        [(*pair, rating) for pair, rating in core.items()],
    )


def test_k_core_removes_dangling_path_and_keeps_cycle(spark):
    cycle = [(1, 1), (1, 2), (2, 1), (2, 2)]
    dangling_path = [
        (user, user + offset) for user in range(3, 8) for offset in (-1, 0)
    ]
    assert_rows_equal(
        graph.compute_k_core(
            make_df(spark, USER_ITEM_SCHEMA, cycle + dangling_path), least_partners=2
        ),
        cycle,
    )


@pytest.mark.parametrize(
    "query",
    [
        graphs.item_pagerank,
        graphs.history_random_walk,
        graphs.item_components,
        graphs.item_communities,
        graphs.dense_rating_core,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()
