"""The co-occurrence matrix C, factored to avoid the quadratic cost of crawlers and shared accounts.

A user with n distinct items adds n squared cells to C, all derived from that user's vector of view
counts. A heavy user can therefore be excluded from the matrix and treated as a virtual item: its
column is that vector, and a profile's rating of it is their dot product. Scores are unchanged.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators.events import USER_ITEM_KEY
from cowatch.operators.joins import (
    estimate_key_counts,
    lookup_join,
    tiled_join,
    explode_arrays,
)
from cowatch.operators.matrix import (
    CELL_KEY,
    cast_counts_to_double,
    build_cooccurrence,
    compute_item_normalizers,
)
from cowatch.operators.pair_counts import (
    compute_cells_by_column,
    item_total_contributions,
    collect_view_lists,
)
from cowatch.operators.products import SparseProduct, join_product_terms
from cowatch.operators.runs import in_runs
from cowatch.runtime import materialize

# A heavy user exceeds both thresholds: distinct items, and item pairs per entry of the whole log.
LEAST_ITEMS = 2_000
LEAST_PAIRS_PER_ENTRY = 1
# Estimated number of terms per cell of C. Only affects the number of tasks that sort the cells.
TERMS_PER_CELL = 6
NEIGHBOR_SUM_COLUMNS = ("neighbors", "mass", "pull")


class CountMatrix:
    """C for the materialized `views`; with `columns_of`, only the columns for that table's items are guaranteed.

    The views are split into `ordinary` and `heavy`; `heavy` is None if there are no heavy users.
    With `divisors`, `weights` is clustered by column and each cell includes its row item's total as `divisor`.
    """

    def __init__(
        self,
        views: DataFrame,
        columns_of: DataFrame | None = None,
        divisors: bool = False,
    ):
        self.ordinary, self.heavy = _split_heavy_users(
            cast_counts_to_double(views.select(*USER_ITEM_KEY, "n"))
        )
        self._columns_of = columns_of
        self.in_runs = divisors
        if divisors:
            self._lists = collect_view_lists(self.ordinary)
            self.ordinary = explode_arrays(self._lists, ["item_id", "n"]).select(
                *USER_ITEM_KEY, "n"
            )

    @cached_property
    def totals(self) -> DataFrame:
        """The materialized (item_id, total) of all logged items."""
        if self.in_runs:
            partial_totals = item_total_contributions(self._lists)
            partial_totals = (
                partial_totals.union(compute_item_normalizers(self.heavy))
                if self.has_heavy_users
                else partial_totals
            )
            return materialize(
                partial_totals.groupBy("item_id").agg(F.sum("total").alias("total"))
            )
        return materialize(
            compute_item_normalizers(
                self.ordinary.union(self.heavy)
                if self.has_heavy_users
                else self.ordinary
            )
        )

    @property
    def has_heavy_users(self) -> bool:
        """Whether there are any heavy users. If not, `weights` equals C and `extend` is a no-op."""
        return self.heavy is not None

    @cached_property
    def weights(self) -> DataFrame:
        """The materialized (row_item, col_item, weight), equivalent to C for profiles returned by `extend`."""
        if self.in_runs:
            cells = self._cells_with_divisors()
        else:
            cells = build_cooccurrence(self.ordinary, self._columns_of).toDF(
                *CELL_KEY, "weight"
            )
        if self.has_heavy_users:
            heavy_vectors = self.heavy.select(
                "item_id", _namespaced_key("user", "user_id").alias("col_item"), "n"
            )
            heavy_vectors = (
                lookup_join(heavy_vectors, self.totals, "item_id")
                if self.in_runs
                else heavy_vectors
            )
            cells = cells.withColumn(
                "col_item", _namespaced_key("item", "col_item")
            ).union(heavy_vectors)
        return materialize(cells)

    def _cells_with_divisors(self) -> DataFrame:
        """Compute cells row by row, which needs only one total per row, then transpose in one packed shuffle.

        Falls back to a self-join of the views only for string ids or when a minority of the columns is requested.
        """
        column_views = self._column_views()
        if column_views is self.ordinary and {
            dtype for _, dtype in self.ordinary.select(USER_ITEM_KEY).dtypes
        } == {"bigint"}:
            requested_items = self.totals
            if self._columns_of is not None:
                requested_items = lookup_join(
                    requested_items,
                    self._columns_of.select("item_id").distinct(),
                    "item_id",
                    "left_semi",
                )
            return compute_cells_by_column(self._lists, self.totals, requested_items)
        rows = self.ordinary.toDF("user_id", "row_item", "value")
        columns = column_views.toDF("user_id", "col_item", "value")
        product = SparseProduct(
            rows,
            columns,
            "user_id",
            of_rows=self.totals.toDF("row_item", "divisor"),
            in_runs=True,
        )
        cells = product.cells().select(
            "col_item", F.col("value").alias("weight"), "divisor", "row_item"
        )
        return in_runs(cells, "col_item", product.work / TERMS_PER_CELL).select(
            *CELL_KEY, "weight", "divisor"
        )

    def _column_views(self) -> DataFrame:
        """Return the views of the requested columns clustered by user, or all views if most would be kept."""
        if self._columns_of is None:
            return self.ordinary
        requested_items = self._columns_of.select("item_id").distinct()
        counts = lookup_join(
            estimate_key_counts("item_id", views=self.ordinary),
            requested_items.withColumn("one", F.lit(1)),
            "item_id",
        )
        total_count, requested_count = counts.agg(
            F.zeroifnull(F.sum("views")), F.zeroifnull(F.sum(counts.views * counts.one))
        ).first()
        if requested_count > total_count / 2:
            return self.ordinary
        return materialize(
            in_runs(
                lookup_join(self.ordinary, requested_items, "item_id", "left_semi"),
                "user_id",
                requested_count,
            )
        )

    def extend(self, profiles: DataFrame) -> DataFrame:
        """Add ratings for the heavy users' virtual items to materialized (user_id, item_id, rating) profiles."""
        if not self.has_heavy_users:
            return profiles
        ratings = profiles.select(*USER_ITEM_KEY, F.zeroifnull("rating").alias("value"))
        overlaps = SparseProduct(
            ratings, self.heavy.toDF("heavy_user", "item_id", "value"), "item_id"
        ).cells()
        virtual_ratings = overlaps.select(
            "user_id", _namespaced_key("user", "heavy_user"), "value"
        )
        return materialize(
            ratings.withColumn("item_id", _namespaced_key("item", "item_id"))
            .union(virtual_ratings)
            .toDF(*USER_ITEM_KEY, "rating")
        )

    def links(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Join each distinct (user, item) pair to the items in the user's profile that co-occur with that item.

        Adds `rated_item`, its `rating`, and the co-occurrence count `n`. Both inputs must be materialized.
        """
        cell_key = ["item_id", "rated_item"]
        terms = tiled_join(
            pairs,
            profiles.select(*USER_ITEM_KEY, "rating").toDF(
                "user_id", "rated_item", "rating"
            ),
            "user_id",
        )
        cells = self.weights.select(*CELL_KEY, "weight")
        if not self.has_heavy_users:
            return lookup_join(terms, cells.toDF(*cell_key, "n"), cell_key, "inner")
        terms = materialize(terms)
        keyed_terms = terms.withColumn("key", _namespaced_key("item", "rated_item"))
        ordinary_terms = lookup_join(
            keyed_terms, cells.toDF("item_id", "key", "n"), ["item_id", "key"], "inner"
        ).drop("key")
        heavy_terms = tiled_join(
            terms, self.heavy.toDF("heavy_user", "rated_item", "rated_n"), "rated_item"
        )
        heavy_terms = lookup_join(
            heavy_terms,
            self.heavy.toDF("heavy_user", "item_id", "n"),
            ["heavy_user", "item_id"],
            "inner",
        )
        partial_counts = ordinary_terms.union(
            heavy_terms.select(*terms.columns, F.col("n") * F.col("rated_n"))
        )
        return partial_counts.groupBy(terms.columns).agg(F.sum("n").alias("n"))

    def neighbor_sums(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """For each distinct (user, item) pair, aggregate the user's other profile items that co-occur with that item.

        Returns (user_id, item_id, neighbors, mass, pull) for pairs with at least one neighbor: the number
        of neighbors, the sum of their counts in C, and that sum weighted by rating. Both inputs must be
        materialized. Items with identical heavy-user view counts get the same contribution from those
        users, so they are processed as one group.
        """
        ratings = profiles.select(*USER_ITEM_KEY, "rating").toDF(
            "user_id", "col_item", "rating"
        )
        cells = materialize(build_cooccurrence(self.ordinary, self._columns_of)).toDF(
            "item_id", "col_item", "n"
        )
        terms = join_product_terms(pairs.select(USER_ITEM_KEY), ratings, cells).filter(
            F.col("item_id") != F.col("col_item")
        )
        n, rating = F.col("n"), F.col("rating")
        if not self.has_heavy_users:
            return _aggregate_neighbor_sums(
                terms, USER_ITEM_KEY, F.lit(1), n, n * rating
            )
        terms = lookup_join(
            lookup_join(terms, self.holders, "item_id"),
            self.holders.toDF("col_item", "col_holders"),
            "col_item",
        )
        is_new_neighbor = _heavy_user_contribution("holders", "col_holders") == 0
        partial_sums = self._heavy_sums(pairs, profiles).union(
            terms.select(*USER_ITEM_KEY, is_new_neighbor.cast("int"), n, n * rating)
        )
        return _aggregate_neighbor_sums(
            partial_sums, USER_ITEM_KEY, *NEIGHBOR_SUM_COLUMNS
        ).filter(F.col("neighbors") > 0)

    def _heavy_sums(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return partial sums that add up to the heavy users' contribution to `neighbor_sums`."""
        pair_count = _heavy_user_contribution("holders", "col_holders")
        self_count = _heavy_user_contribution("holders", "holders")
        item_count = F.col("items")
        rating = F.col("rating")
        group_key = ["user_id", "holders"]
        candidates = materialize(
            lookup_join(pairs.select(USER_ITEM_KEY), self.holders, "item_id", "inner")
        )
        groups = (
            lookup_join(profiles, self.holders, "item_id", "inner")
            .groupBy(group_key)
            .agg(F.count("*"), F.sum(rating))
        )
        groups = materialize(groups.toDF("user_id", "col_holders", "items", "rating"))
        matches = tiled_join(
            materialize(candidates.select(group_key).distinct()), groups, "user_id"
        ).filter(pair_count > 0)
        sums_with_self = lookup_join(
            candidates,
            _aggregate_neighbor_sums(
                matches,
                group_key,
                item_count,
                pair_count * item_count,
                pair_count * rating,
            ),
            group_key,
            "inner",
        )
        self_correction = candidates.join(profiles, USER_ITEM_KEY).select(
            *USER_ITEM_KEY, F.lit(-1), -self_count, -self_count * rating
        )
        return sums_with_self.drop("holders").union(self_correction)

    @cached_property
    def holders(self) -> DataFrame:
        """The materialized (item_id, holders) for heavy users' items, with those users as a sorted (user_id, n) array."""
        holders = F.sort_array(F.collect_list(F.struct("user_id", "n")))
        return materialize(self.heavy.groupBy("item_id").agg(holders.alias("holders")))


def _aggregate_neighbor_sums(
    df: DataFrame, keys: list[str], *value_cols: Column | str
) -> DataFrame:
    return df.groupBy(keys).agg(
        *(
            F.sum(column).alias(name)
            for column, name in zip(value_cols, NEIGHBOR_SUM_COLUMNS)
        )
    )


def _heavy_user_contribution(left_col: str, right_col: str) -> Column:
    """Return the heavy users' contribution to a cell of C: the dot product of two items' `holders` arrays."""
    products = F.map_zip_with(
        *map(F.map_from_entries, (left_col, right_col)),
        lambda _, a, b: F.zeroifnull(a * b),
    )
    return F.zeroifnull(
        F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)
    )


def _split_heavy_users(views: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the views into (ordinary, heavy) by user; heavy is None if there are no heavy users."""
    items_per_user = estimate_key_counts("user_id", items=views)
    entry_count, max_items = items_per_user.agg(
        F.zeroifnull(F.sum("items")), F.zeroifnull(F.max("items"))
    ).first()
    threshold = max(LEAST_ITEMS, (LEAST_PAIRS_PER_ENTRY * entry_count) ** 0.5)
    if max_items <= threshold:
        return views, None
    heavy_users = materialize(items_per_user.filter(F.col("items") > threshold))
    return tuple(
        materialize(lookup_join(views, heavy_users, "user_id", how))
        for how in ("left_anti", "left_semi")
    )


def _namespaced_key(kind: str, key: str) -> Column:
    """Suffix `key` with `kind` so that item ids and user ids cannot collide."""
    return F.concat_ws(" ", key, F.lit(kind))
