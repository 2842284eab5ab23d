"""Dense-matrix reference implementations for results that can't be expressed in SQL."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

from cowatch.sources.tables import table_path


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Return a table's rows with non-null user and item ids, in arrival order."""
    rows = pq.read_table(table_path(data_dir, name)).to_pylist()
    rows = [
        row for row in rows if row["user_id"] is not None and row["item_id"] is not None
    ]
    return sorted(rows, key=lambda row: row.get("seq", 0))


def latest_ratings(rows: list[dict]) -> dict[tuple[int, int], float | None]:
    """Return the latest rating per (user, item), or None if it is null or non-finite, ordered by last occurrence."""
    latest = {}
    for row in rows:
        pair = (row["user_id"], row["item_id"])
        rating = row["rating"]
        latest.pop(pair, None)
        latest[pair] = rating if rating is not None and math.isfinite(rating) else None
    return latest


def usable_ratings(data_dir: str) -> dict[tuple[int, int], float]:
    latest = latest_ratings(read_rows(data_dir, "ratings"))
    return {pair: rating for pair, rating in latest.items() if rating is not None}


def leave_last_out_split(ratings: dict) -> tuple[dict, dict]:
    """Split ratings into train and test sets, holding out the last rating of each user with at least five."""
    items_by_user = {}
    for user, item in ratings:
        items_by_user.setdefault(user, []).append(item)
    held_out = {
        (user, items[-1]) for user, items in items_by_user.items() if len(items) >= 5
    }
    return {pair: ratings[pair] for pair in ratings.keys() - held_out}, {
        pair: ratings[pair] for pair in held_out
    }


@dataclass
class Log:
    """An interaction log as the dense user-item matrix A, with users and items in ascending order."""

    users: list[int]
    items: list[int]
    views: np.ndarray

    @classmethod
    def of(cls, data_dir: str, name: str) -> "Log":
        rows = read_rows(data_dir, name)
        users, user_indices = np.unique(
            [row["user_id"] for row in rows], return_inverse=True
        )
        items, item_indices = np.unique(
            [row["item_id"] for row in rows], return_inverse=True
        )
        views = np.zeros((len(users), len(items)))
        np.add.at(views, (user_indices, item_indices), 1)
        return cls(users.tolist(), items.tolist(), views)

    @property
    def counts(self) -> np.ndarray:
        return self.views.T @ self.views

    @property
    def weights(self) -> np.ndarray:
        counts = self.counts
        return counts / counts.sum(axis=0)

    @property
    def common_users(self) -> np.ndarray:
        seen = np.sign(self.views)
        return seen.T @ seen
