"""Streaming jobs that incrementally update published recommendations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators.activity import rank_weekly_top_items, count_weekly_viewers
from cowatch.operators.events import (
    get_latest_titles,
    get_user_history,
    get_distinct_users,
)
from cowatch.operators.history_score import compute_history_sum_deltas, normalize_rows
from cowatch.operators.joins import lookup_join
from cowatch.operators.ordering import top_n_per_group
from cowatch.operators.pruning import top_k_unseen_pruned
from cowatch.operators.ranking import (
    attach_titles,
    score_desc_order,
    exclude_seen,
    filter_positive_scores,
    top_k,
)
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize, settings
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import (
    INTERACTIONS_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    WEIGHTS_SCHEMA,
    read_table,
)
from cowatch.streaming.batches import AVAILABLE_NOW, TriggerConfig
from cowatch.streaming.state import upsert_ratings, upsert_views

ITEM_SUMS_SCHEMA = {"item_id": "bigint", "raw_score": "double", "total": "double"}
TOP_ITEMS_SCHEMA = {
    "part": "int",
    "rank": "int",
    "item_id": "bigint",
    "score": "double",
}
TITLES_SCHEMA = {
    "rank": "int",
    "item_id": "bigint",
    "score": "double",
    "title": "string",
}
LISTS_SCHEMA = {
    "user_id": "bigint",
    "rank": "int",
    "item_id": "bigint",
    "score": "double",
}
CHARTS_SCHEMA = {
    "week_start": "date",
    "rank": "int",
    "item_id": "bigint",
    "viewers": "bigint",
}
# Maximum number of matrix column ids to broadcast. Batches that reference more skip the semi-join filter on the weights.
MOST_PICKED_COLUMNS = 1_000_000
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _replace_lists(
    table: KeyedTable,
    label: str,
    users_df: DataFrame,
    recommendations_df: DataFrame,
    k: int,
) -> None:
    """Replace all rows for the distinct users in `users_df` with `recommendations_df`, in a table keyed by user and rank."""
    user_ranks_df = users_df.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.lit(k)))
    )
    table.merge(
        label,
        user_ranks_df.join(recommendations_df, table.keys, "left"),
        delete_if=F.isnull("item_id"),
    )


def _lookup_weight_columns(
    weights_table: KeyedTable, histories: DataFrame
) -> DataFrame:
    """Return stored weights covering every matrix column that the histories reference, without shuffling the weights."""
    column_ids_df = materialize(
        histories.select(F.col("item_id").alias("col_item")).distinct()
    )
    bucket_weights_df = weights_table.read(near=column_ids_df)
    if column_ids_df.count() > MOST_PICKED_COLUMNS:
        return bucket_weights_df
    return materialize(
        lookup_join(
            bucket_weights_df, F.broadcast(column_ids_df), "col_item", "left_semi"
        )
    )


def stream_history_recommendations(
    spark: SparkSession,
    folder: str,
    histories: str,
    movies: str,
    output: str,
    owner: int | None = None,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top-k unseen titles for one user's history from a stream of views.

    The scores need only two running sums per item, and a batch updates only the sums for its users' items.
    Each item bucket stores its own top k, so unaffected buckets are never read.
    The sums are valid only for the history the stream started with; a new history needs a new output directory.
    """
    history_df = get_user_history(read_table(spark, histories, RATINGS_SCHEMA), owner)
    catalog_df = get_latest_titles(read_table(spark, movies, MOVIES_SCHEMA))
    sums_table = KeyedTable(spark, f"{output}/sums", ITEM_SUMS_SCHEMA, ["item_id"])
    top_items_table = KeyedTable(
        spark, f"{output}/leaders", TOP_ITEMS_SCHEMA, ["part", "rank"], buckets=1
    )
    titles_table = KeyedTable(
        spark, f"{output}/titles", TITLES_SCHEMA, ["rank"], buckets=1
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        deltas_df = materialize(
            compute_history_sum_deltas(
                upsert_views(spark, f"{output}/views", batch, label), history_df
            )
        )
        updated_sums = {
            name: F.zeroifnull(name) + F.col(f"{name}_change")
            for name in ("raw_score", "total")
        }
        sums_table.merge(
            label,
            deltas_df.join(
                sums_table.read(near=deltas_df), "item_id", "left"
            ).withColumns(updated_sums),
        )
        scores_df = exclude_seen(
            normalize_rows(sums_table.read(near=deltas_df)), history_df
        ).withColumn("part", sums_table.bucket())
        top_items_table.merge(
            label, top_n_per_group(scores_df, ["part"], score_desc_order(), k)
        )
        titles_table.replace(
            label, attach_titles(top_k(top_items_table.read(), k), catalog_df)
        )

    pace.apply(pace.watch(spark, folder, INTERACTIONS_SCHEMA), process_batch, output)
    return titles_table.read()


def serve_histories(
    spark: SparkSession,
    folder: str,
    weights: str,
    output: str,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score a stream of history entries with stored weights and replace the affected users' recommendations.

    The weights are first copied to a table bucketed by matrix column, so each batch reads only the buckets it needs.
    """
    weights_df = read_table(spark, weights, WEIGHTS_SCHEMA)
    weights_version = hashlib.sha256(
        " ".join(sorted(weights_df.inputFiles())).encode()
    ).hexdigest()
    weights_table = KeyedTable(
        spark,
        f"{output}/weights/{weights_version}",
        WEIGHTS_SCHEMA,
        ["col_item", "row_item"],
    )
    weights_table.replace("copy", weights_df)
    recommendations_table = KeyedTable(
        spark, f"{output}/lists", LISTS_SCHEMA, ["user_id", "rank"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        histories_df = upsert_ratings(spark, f"{output}/histories", batch, label)
        batch_weights_df = _lookup_weight_columns(weights_table, histories_df)
        _replace_lists(
            recommendations_table,
            label,
            get_distinct_users(histories_df),
            filter_positive_scores(
                top_k_unseen_pruned(Scorer(histories_df, batch_weights_df), k)
            ),
            k,
        )

    pace.apply(pace.watch(spark, folder, RATINGS_SCHEMA), process_batch, output)
    return recommendations_table.read()


def stream_weekly_charts(
    spark: SparkSession,
    folder: str,
    output: str,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the weekly top-k items by distinct viewer count.

    Late views still count toward the week they occurred in, so there is no watermark and the state store holds
    every distinct (week, item, user). The job therefore keeps its state on disk, in RocksDB. Because counts only
    increase, a week's new top k can be computed from its previous top k and the counts updated by the batch.
    """
    charts_table = KeyedTable(
        spark, f"{output}/charts", CHARTS_SCHEMA, ["week_start", "rank"], buckets=1
    )

    def process_batch(updated_counts_df: DataFrame, label: str) -> None:
        grouped_candidates = (
            rank_weekly_top_items(updated_counts_df, k)
            .union(charts_table.read(before=label))
            .groupBy("week_start", "item_id")
        )
        # Spark commits its state only if the batch is fully consumed, so materialize replayed batches too.
        charts_table.replace(
            label,
            materialize(
                rank_weekly_top_items(
                    grouped_candidates.agg(F.max("viewers").alias("viewers")), k
                )
            ),
        )

    with settings(spark, ROCKSDB_STATE_CONF):
        pace.apply(
            count_weekly_viewers(pace.watch(spark, folder, INTERACTIONS_SCHEMA)),
            process_batch,
            output,
        )
    return charts_table.read()
