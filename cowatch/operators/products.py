"""Sparse matrix multiplication, used for both co-occurrence counting and item scoring.

A plain join and grouped sum shuffles and hashes every term, and a top-k then sorts every sum.
Instead, Spark joins and shuffles arrays of terms and co-locates those of each output row.
Each task aggregates them with Arrow and emits only the cells needed downstream.
An array is shuffled once per entry it is multiplied by, so numeric arrays are packed first.
When arrays are long, rows that need the same arrays are sent to the same task and share one copy.
"""

import math
from dataclasses import replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cowatch.operators import row_sums
from cowatch.operators.circles import should_cluster, partition_pieces_by_cluster
from cowatch.operators.joins import (
    JoinKeys,
    JoinTiling,
    estimate_key_counts,
    normalize_keys,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
    explode_arrays,
)
from cowatch.operators.runs import pack_rows_by_key
from cowatch.runtime import materialize

# An output row with more terms than this is wide (skewed) and is aggregated across multiple tasks.
MOST_TERMS_PER_ROW = 10_000_000
# A row that may exceed this many cells is also wide, since a task keeps the current row's cells in memory.
MOST_CELLS_PER_ROW = 700_000
# Approximate size of a packed term relative to one unpacked number.
PACKED_WIDTH_RATIO = 0.6
# Item count above which a user profile is considered long.
LONG_PROFILE = 1_000

# Pickle the task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(row_sums)


class SparseProduct:
    """The product of two materialized sparse matrices, each with `join_keys` and a `value` column.

    The remaining column of `left` is the output row id, and the first remaining column of `right` is the
    output column id; neither may be null. Further columns of `right` are attributes of the output column
    and are passed through, as are the columns of `of_rows`, a table with one record per row id.

    Two performance hints leave the result unchanged. `in_runs` indicates that rows with the same key are
    mostly contiguous in `right`, which makes them cheaper to shuffle. `longest_row` is a known upper bound
    on the terms per output row; a low bound avoids scanning both sides for wide rows.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: JoinKeys,
        of_rows: DataFrame | None = None,
        in_runs: bool = False,
        longest_row: float = math.inf,
    ):
        (self._row,), self._column = (
            df.drop(*normalize_keys(join_keys), "value").columns for df in (left, right)
        )
        self._right, self._of_rows = right, of_rows
        self._tiling = replace(
            JoinTiling.of(left.withColumnRenamed("value", "_factor"), right, join_keys),
            in_runs=in_runs,
        )
        self._longest_row = min(self.work, longest_row)

    @property
    def work(self) -> float:
        """The estimated number of terms in the product."""
        return self._tiling.terms

    def cells(
        self, extra_cells: DataFrame | None = None, best: int | None = None
    ) -> DataFrame:
        """Return every cell with at least one term, with the sum as `value` and the term count as `terms`.

        `extra_cells` (row, column, value) are added as additional terms. Cells that sum to NaN are
        dropped, so a cell can be excluded by adding NaN to it.

        Set `best` only if the caller keeps at most that many top cells per row, ranked by `value`, or by
        `value / divisor` if `right` has that column. Cells that cannot rank that high may be pruned.
        """
        left = self._tiling.left
        wide_row_ids = self._wide_rows(extra_cells)
        if wide_row_ids is None:
            return self._sum_in_tasks(left, extra_cells, best=best)

        def filter_inputs(how: str) -> list[DataFrame]:
            return [
                lookup_join(df, wide_row_ids, self._row, how)
                for df in (left, extra_cells)
                if df is not None
            ]

        narrow_cells = self._sum_in_tasks(*filter_inputs("left_anti"), best=best)
        wide_cells = self._sum_across_tasks(
            self._wide_pieces(*filter_inputs("left_semi"))
        )
        if self._of_rows is not None:
            wide_cells = lookup_join(
                wide_cells,
                materialize(
                    lookup_join(self._of_rows, wide_row_ids, self._row, "left_semi")
                ),
                self._row,
            )
        return narrow_cells.unionByName(wide_cells)

    def _wide_rows(self, extra_cells: DataFrame | None) -> DataFrame | None:
        """Return the ids of the wide rows, or None if there are none."""
        max_terms = self._most_terms_per_row()
        if self._longest_row <= max_terms:
            return None
        term_counts = self._tiling.terms_by(self._row)
        if extra_cells is not None:
            term_counts = term_counts.union(
                estimate_key_counts(self._row, terms=extra_cells)
            )
        wide_row_ids = materialize(
            term_counts.filter(F.col("terms") > max_terms).select(self._row)
        )
        return None if wide_row_ids.isEmpty() else wide_row_ids

    def _most_terms_per_row(self) -> int:
        """Return the wide-row threshold. A row's cell count is bounded by its terms and by the product's columns."""
        if min(self._longest_row, self._tiling.right_rows) <= MOST_CELLS_PER_ROW:
            return MOST_TERMS_PER_ROW
        num_columns = self._right.agg(F.approx_count_distinct(self._column[0])).first()[
            0
        ]
        return (
            MOST_TERMS_PER_ROW
            if num_columns <= MOST_CELLS_PER_ROW
            else min(MOST_TERMS_PER_ROW, MOST_CELLS_PER_ROW)
        )

    def _pieces(
        self, left: DataFrame, extra_cells: DataFrame | None = None
    ) -> DataFrame:
        joined = (
            replace(self._tiling, left=left)
            .pieces()
            .select(self._row, "_factor", *self._column, "value")
        )
        return (
            joined
            if extra_cells is None
            else joined.unionByName(self._as_pieces(extra_cells))
        )

    def _packed_kinds(self, pieces: DataFrame) -> list[str] | None:
        """Return the element types of the array columns, or None if they cannot be packed."""
        array_cols = [*self._column, "value"]
        dtypes = [
            pieces.schema[name].dataType.elementType.simpleString()
            for name in array_cols
        ]
        return (
            dtypes
            if {*dtypes, *map(dict(self._tiling.right.dtypes).get, array_cols)}
            <= {"bigint", "double"}
            else None
        )

    def _wide_pieces(
        self, left: DataFrame, extra_cells: DataFrame | None = None
    ) -> DataFrame:
        """Return `_pieces` for wide rows, prefiltering and packing runs before the join's shuffle where possible."""
        pieces = self._pieces(left, extra_cells)
        if not (self._tiling.in_runs and (dtypes := self._packed_kinds(pieces))):
            return pieces
        right = prefilter_by_keys(self._tiling.right, left, self._tiling.on)
        tiling = replace(
            self._tiling, left=left, right=right, compact=[*self._column, "value"]
        )
        packed = tiling.pieces().select(self._row, "_factor", "_packed")
        packed = (
            packed
            if extra_cells is None
            else packed.unionByName(self._as_packed_pieces(extra_cells, dtypes))
        )
        unpack_batches = row_sums.RowSumAggregator(
            self._row, self._column, None, dtypes
        ).unpacked
        return packed.mapInArrow(unpack_batches, pieces.schema.toNullable())

    def _as_pieces(self, extra_cells: DataFrame) -> DataFrame:
        piece_exprs = {
            "_factor": F.lit(1),
            **{name: F.array(name) for name in (self._column[0], "value")},
        }
        piece_exprs |= {name: F.array(F.lit(None)) for name in self._column[1:]}
        return extra_cells.withColumns(piece_exprs)

    def _as_packed_pieces(self, extra_cells: DataFrame, dtypes: list[str]) -> DataFrame:
        entry_exprs = (
            F.col(self._column[0]),
            *(F.lit(None) for _ in self._column[1:]),
            F.col("value"),
        )
        array_cols = [*self._column, "value"]
        entries = extra_cells.select(
            self._row, *(expr.cast(dtype) for expr, dtype in zip(entry_exprs, dtypes))
        )
        packed = pack_rows_by_key(
            entries.toDF(self._row, *array_cols), [self._row], array_cols
        )
        return packed.select(self._row, F.lit(1).alias("_factor"), "_packed")

    def _pieces_by_row(
        self, left: DataFrame, extra_cells: DataFrame | None, dtypes: list[str] | None
    ) -> DataFrame:
        """Return the pieces co-located and sorted within partitions by row id, packed if `dtypes` is given."""
        array_cols = [*self._column, "value"]
        tiling = replace(self._tiling, left=left, compact=array_cols if dtypes else ())
        output_cols = [self._row, "_factor", *(["_packed"] if dtypes else array_cols)]
        term_width = PACKED_WIDTH_RATIO if dtypes else len(array_cols)
        if extra_cells is not None:
            extra_cells = (
                self._as_packed_pieces(extra_cells, dtypes)
                if dtypes
                else self._as_pieces(extra_cells)
            )
        if should_cluster(tiling, term_width):
            if self._of_rows is not None:
                tiling = replace(
                    tiling, left=lookup_join(left, self._of_rows, self._row)
                )
                extra_cells = (
                    None
                    if extra_cells is None
                    else lookup_join(extra_cells, self._of_rows, self._row)
                )
                output_cols += self._of_rows.drop(self._row).columns
            pieces = partition_pieces_by_cluster(
                tiling, self._row, term_width, extra_cells
            ).select(output_cols)
        else:
            pieces = tiling.pieces().select(output_cols)
            pieces = pieces if extra_cells is None else pieces.unionByName(extra_cells)
            if self._of_rows is None:
                pieces = pieces.repartition(self._row)
            else:
                # A plain join reuses the pieces' shuffle, so Spark won't split a row across tasks.
                pieces = pieces.repartition(tiling.tasks, self._row)
                pieces = pieces.join(
                    self._of_rows.repartition(tiling.tasks, self._row),
                    self._row,
                    "left",
                )
        return pieces.sortWithinPartitions(self._row)

    def _sum_in_tasks(
        self, left: DataFrame, extra_cells: DataFrame | None = None, *, best: int | None
    ) -> DataFrame:
        """Shuffle each row's pieces to a single task and sum them with a streaming aggregation."""
        pieces = self._pieces(left, extra_cells)
        schema_template = pieces.select(
            self._row,
            *(F.get(name, 0).alias(name) for name in self._column),
            (F.col("_factor") * F.get("value", 0)).alias("value"),
            F.lit(0).cast("bigint").alias("terms"),
        )
        dtypes = self._packed_kinds(pieces)
        sorted_pieces = self._pieces_by_row(left, extra_cells, dtypes)
        row_attr_cols = (
            [] if self._of_rows is None else self._of_rows.drop(self._row).columns
        )
        schema = StructType(
            [
                *schema_template.schema,
                *(sorted_pieces.schema[name] for name in row_attr_cols),
            ]
        ).toNullable()
        return sorted_pieces.mapInArrow(
            row_sums.RowSumAggregator(
                self._row, self._column, best, dtypes, row_attr_cols
            ),
            schema,
        )

    def _sum_across_tasks(self, pieces: DataFrame) -> DataFrame:
        """Sum with Spark's native aggregation, which combines terms map-side and distributes a row by column id."""
        id_col, *attr_cols = self._column
        agg_exprs = F.sum(F.col("_factor") * F.col("value")).alias("value"), F.count(
            "*"
        ).alias("terms")
        grouped_terms = explode_arrays(pieces, [*self._column, "value"]).groupBy(
            self._row, id_col
        )
        return grouped_terms.agg(
            *(F.max(name).alias(name) for name in attr_cols), *agg_exprs
        ).filter(~F.isnan("value"))


def count_shared_keys(
    left: DataFrame, right: DataFrame, join_keys: JoinKeys
) -> DataFrame:
    """Count the keys shared by each pair of ids, as `terms`, using the `SparseProduct` of two tables without values."""
    indicator_dfs = (
        df.withColumn("value", F.lit(1).cast("bigint")) for df in (left, right)
    )
    return SparseProduct(*indicator_dfs, join_keys).cells().drop("value")


def join_product_terms(
    pairs: DataFrame, profiles: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the terms of selected product cells by joining three materialized tables with unique keys.

    Their leading columns are (user_id, item_id), (user_id, col_item) and (item_id, col_item). Each pair
    is joined to its user's profile first and then to the cells. The join order is reversed when the
    profile is long and the item has fewer cells than the profile has items.
    """

    def join_profiles_first(df: DataFrame) -> DataFrame:
        return lookup_join(
            tiled_join(df, profiles, "user_id"), cells, ["item_id", "col_item"], "inner"
        )

    long_profiles = materialize(
        estimate_key_counts("user_id", _rated=profiles).filter(
            F.col("_rated") > LONG_PROFILE
        )
    )
    if long_profiles.isEmpty():
        return join_profiles_first(pairs)
    annotated_pairs = lookup_join(
        lookup_join(pairs, long_profiles, "user_id"),
        estimate_key_counts("item_id", _cells=cells),
        "item_id",
    )
    annotated_pairs = materialize(
        annotated_pairs.select(
            *pairs.columns,
            (F.zeroifnull("_cells") < F.zeroifnull("_rated")).alias("_turn"),
        )
    )
    cells_first_terms = tiled_join(
        annotated_pairs.filter("_turn").drop("_turn"), cells, "item_id"
    )
    cells_first_terms = lookup_join(
        cells_first_terms, profiles, ["user_id", "col_item"], "inner"
    )
    return join_profiles_first(
        annotated_pairs.filter("NOT _turn").drop("_turn")
    ).unionByName(cells_first_terms)
