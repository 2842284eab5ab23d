"""A stored co-occurrence matrix that tracks which log rows it covers, so incremental updates match a full rebuild."""

import uuid
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators.events import (
    USER_ITEM_KEY,
    drop_incomplete_events,
    get_distinct_users,
    count_views,
)
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import (
    CELL_KEY,
    build_cooccurrence,
    compute_cooccurrence_delta,
)
from cowatch.runtime import UNCOMPRESSED_OPTIONS, materialize, reads_large_table
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import COUNTS_SCHEMA, to_ddl, empty_dataframe

MAX_BROADCAST_CELLS = MOST_BROADCAST_ITEMS = 1_000_000
ID_LIST_SCHEMAS = {
    "erased": {"user_id": "bigint"},
    "replaced": {"item_id": "bigint", "new_item_id": "bigint"},
}
NO_ID_LIST = "none"


def open_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a stored co-occurrence matrix."""
    return KeyedTable(spark, path, COUNTS_SCHEMA, CELL_KEY)


def apply_count_deltas(
    table: KeyedTable,
    changes: DataFrame,
    upper_half: bool = False,
    all_cells: bool = False,
) -> DataFrame:
    """Return (row_item, col_item, change) with the updated count `n`. A negative count fails the job.

    Only affected buckets are scanned, and for a small delta only the affected cells are shuffled.
    With `all_cells`, all other stored cells are included too, with a null `change`.
    With `upper_half`, cells below the diagonal are filtered out on both sides of the join.
    """
    cell_filter = F.col("row_item") <= F.col("col_item") if upper_half else F.lit(True)
    if all_cells:
        cells = changes.filter(cell_filter).join(
            table.read().filter(cell_filter), CELL_KEY, "full"
        )
    else:
        changes = materialize(changes.filter(cell_filter))
        existing = table.read(near=changes).filter(cell_filter)
        if changes.count() <= MAX_BROADCAST_CELLS:
            existing = existing.join(F.broadcast(changes), CELL_KEY, "left_semi")
        cells = changes.join(existing.hint("merge"), CELL_KEY, "left")
    new_count = F.zeroifnull("n") + F.zeroifnull("change")
    error_message = F.format_string(
        "negative count in cell %s:%s; the log no longer matches the matrix", *CELL_KEY
    )
    return cells.withColumn(
        "n", F.when(new_count >= 0, new_count).otherwise(F.raise_error(error_message))
    )


class MatrixCoverage(NamedTuple):
    """The date range that a matrix covers, and the names of its stored lists of erased users and replaced item ids.

    It is serialized as the commit label, so it is updated atomically with the counts.
    """

    first: date
    last: date
    erased: str = NO_ID_LIST
    replaced: str = NO_ID_LIST

    @classmethod
    def of(cls, label: str) -> Self:
        start_date, end_date, *list_names = label.split("_")
        return cls(
            date.fromisoformat(start_date), date.fromisoformat(end_date), *list_names
        )

    def label(self) -> str:
        return "_".join(map(str, self))

    def has_erasures(self) -> bool:
        return self.erased != NO_ID_LIST

    def has_day(self) -> Column:
        return F.col("logged_on").between(
            *(F.lit(str(day)).cast("date") for day in (self.first, self.last))
        )


class StoredMatrix:
    """The co-occurrence matrix for a date range of a log, with erased users excluded and item ids remapped."""

    def __init__(self, spark: SparkSession, path: str, must_exist: bool = False):
        self.table = open_count_table(spark, path)
        label = self.table.label()
        if must_exist and label is None:
            raise FileNotFoundError(f"no stored matrix at {path}")
        self.coverage = label and MatrixCoverage.of(label)

    def listed(self, list_type: str) -> DataFrame:
        """Return the committed id list for `list_type`, a key of `ID_LIST_SCHEMAS`."""
        list_name = getattr(self.coverage, list_type, NO_ID_LIST)
        if list_name == NO_ID_LIST:
            return empty_dataframe(self.table.spark, ID_LIST_SCHEMAS[list_type])
        return self.table.spark.read.schema(to_ddl(ID_LIST_SCHEMAS[list_type])).parquet(
            f"{self.table.path}/{list_type}/{list_name}"
        )

    def move(
        self,
        log: DataFrame,
        start_date: date,
        end_date: date,
        users_to_erase: DataFrame | None = None,
        report: bool = True,
    ) -> DataFrame | None:
        """Update the matrix to cover `start_date` through `end_date`, and permanently erase `users_to_erase`.

        Only users with added or removed rows are processed. Returns the changed cells, as in `apply_count_deltas`.
        An erasure rewrites the stored cells. With `report=False`, it reads them only once and returns None.
        """
        old_coverage = self.coverage
        new_coverage = MatrixCoverage(start_date, end_date, *(self.coverage or ())[2:])
        new_erasures = (
            None
            if users_to_erase is None
            else self._unlisted(get_distinct_users(users_to_erase), "erased")
        )
        if new_erasures is not None:
            new_coverage = new_coverage._replace(
                erased=self._store(self.listed("erased").union(new_erasures), "erased")
            )
        if old_coverage is None:
            events = drop_incomplete_events(log).filter(new_coverage.has_day())
            events = (
                events
                if new_erasures is None
                else lookup_join(events, new_erasures, "user_id", "left_anti")
            )
            self.table.replace(
                new_coverage.label(), build_cooccurrence(count_views(events))
            )
            self.coverage = new_coverage
            return self.table.read().select(*CELL_KEY, F.col("n").alias("change"), "n")
        if new_coverage == old_coverage:
            return empty_dataframe(
                self.table.spark, dict.fromkeys([*CELL_KEY, "change", "n"], "bigint")
            )
        changes = compute_cooccurrence_delta(
            self._touched_views(drop_incomplete_events(log), new_coverage, new_erasures)
        )
        if report or new_erasures is None:
            return self._commit(
                new_coverage, apply_count_deltas(self.table, changes, upper_half=True)
            )
        self._commit(
            new_coverage,
            apply_count_deltas(self.table, changes, all_cells=True),
            all_cells=True,
        )
        return None

    def replace_items(self, id_mapping: DataFrame) -> None:
        """Merge the counts of each `item_id` into its `new_item_id`, as if the log had always used the new id."""
        new_mapping = self._unlisted(id_mapping, "replaced")
        if new_mapping is None:
            return
        full_mapping = _remap_item_ids(
            self.listed("replaced"), new_mapping, "new_item_id"
        ).union(new_mapping)
        affected_items = materialize(
            new_mapping.select(
                F.explode(F.array("item_id", "new_item_id")).alias("item_id")
            ).distinct()
        )
        item_lookup = (
            F.broadcast(affected_items)
            if affected_items.count() <= MOST_BROADCAST_ITEMS
            else affected_items
        )
        # The matrix is symmetric, so the affected items' rows are enough to derive all old and new counts.
        cells = lookup_join(
            self.table.read(), item_lookup.toDF("row_item"), "row_item", "left_semi"
        )
        cells = materialize(cells).withColumn("old", F.struct(*CELL_KEY))
        remapped = _remap_item_ids(
            _remap_item_ids(cells, new_mapping, "row_item"), new_mapping, "col_item"
        )
        deltas = remapped.selectExpr(
            "stack(2, old.row_item, old.col_item, -n, 0L, row_item, col_item, n, n)"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("change", "n"))
        changes = (
            deltas.toDF(*CELL_KEY, "change", "n")
            .groupBy(CELL_KEY)
            .agg(*sum_exprs)
            .filter(F.col("change") != 0)
        )
        changes = lookup_join(
            changes,
            item_lookup.toDF("col_item").withColumn("has_twin", F.lit(True)),
            "col_item",
        )
        changes = changes.filter(
            F.isnull("has_twin") | (F.col("row_item") <= F.col("col_item"))
        )
        self._commit(
            self.coverage._replace(replaced=self._store(full_mapping, "replaced")),
            changes,
        )

    def _touched_views(
        self,
        events: DataFrame,
        new_coverage: MatrixCoverage,
        new_erasures: DataFrame | None,
    ) -> DataFrame:
        """Return materialized (user_id, item_id, before, after) view counts for users with added or removed rows."""
        in_old_range = self.coverage.has_day()
        in_new_range = new_coverage.has_day()
        # Unlike `in_old_range != in_new_range`, this predicate is pushed down, so the scan can skip all other days.
        users = get_distinct_users(
            events.filter(
                (in_old_range & ~in_new_range) | (in_new_range & ~in_old_range)
            )
        )
        users = lookup_join(
            users, self.listed("erased"), "user_id", "left_anti"
        ).withColumn("stays", F.lit(True))
        if new_erasures is not None:
            users = users.union(new_erasures.withColumn("stays", F.lit(False)))
            users = users.groupBy("user_id").agg(F.bool_and("stays").alias("stays"))
        in_new_matrix = in_new_range & F.col("stays")
        affected_events = lookup_join(
            events.filter(in_old_range | in_new_range),
            materialize(users),
            "user_id",
            "inner",
        ).filter(in_old_range | in_new_matrix)
        grouped = _remap_item_ids(
            affected_events, self.listed("replaced"), "item_id"
        ).groupBy(USER_ITEM_KEY)
        return materialize(
            grouped.agg(
                F.count_if(in_old_range).alias("before"),
                F.count_if(in_new_matrix).alias("after"),
            )
        )

    def _unlisted(self, df: DataFrame, list_type: str) -> DataFrame | None:
        """Return the rows whose id is not yet in the committed list, or None if there are none."""
        new_rows = materialize(
            df.join(self.listed(list_type), df.columns[0], "left_anti")
        )
        return None if new_rows.isEmpty() else new_rows

    def _store(self, df: DataFrame, list_type: str) -> str:
        list_name = uuid.uuid4().hex
        df.write.options(**UNCOMPRESSED_OPTIONS).parquet(
            f"{self.table.path}/{list_type}/{list_name}"
        )
        return list_name

    def _commit(
        self, coverage: MatrixCoverage, cells: DataFrame, all_cells: bool = False
    ) -> DataFrame:
        """Commit and return the updated cells. Unless `all_cells` is set, they are mirrored across the diagonal first."""
        if not all_cells:
            half = materialize(cells.select(*CELL_KEY, "change", "n"))
            mirrored = half.filter(F.col("row_item") != F.col("col_item")).select(
                *reversed(CELL_KEY), "change", "n"
            )
            cells = half.union(mirrored)
        has_new_erasures = coverage.erased != self.coverage.erased
        is_large = reads_large_table(cells)
        self.table.merge(
            coverage.label(),
            cells,
            F.col("n") == 0,
            compact=has_new_erasures,
            large=is_large,
            all_keys=all_cells,
        )
        self.coverage = coverage
        return cells


def _remap_item_ids(df: DataFrame, id_mapping: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(df, id_mapping.toDF(column, "_new_id"), column)
    return joined.withColumn(column, F.coalesce("_new_id", column)).drop("_new_id")
