"""Near-duplicate similarity criteria and exact verification of candidates on their full shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.llm.batches import to_list_array, flatten_to_bytes, lengths_to_offsets
from cowatch.llm.hyperminhash import (
    NUM_BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    compute_registers,
    build_shingle_sets,
)
from cowatch.llm.id_filter import split_by_ids
from cowatch.operators.joins import explode_buckets, lookup_join

SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, registers: binary>"
# A candidate is verified unless its Jaccard estimate is this many standard errors below the threshold.
STANDARD_ERRORS = 5
# Approximate maximum number of shingles on one side of a tile. The documents per side match the size of the
# group's smaller side, clamped to the two limits below, to avoid replicating the larger side.
TILE_SHINGLES = 1 << 18
LEAST_TILE_SIDE, MOST_TILE_SIDE = 64, 2048


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return flatten_to_bytes(registers)[0].view(np.uint16).reshape(-1, NUM_BUCKETS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `percent`%.

    With bands of four registers, the false negative rate is about 1 in 100,000 for a pair at exactly
    75%, and about 1 in ten million at 80%. Use smaller bands for lower thresholds.
    """

    percent: int = 75
    shingle_words: int = 5
    band_size: int = 4

    def is_reached[T](self, common: T, left_size: T, right_size: T) -> T:
        """Return whether two sets sharing `common` shingles meet the threshold. Accepts numbers or columns."""
        return 100 * common >= self.percent * (left_size + right_size - common)

    def is_plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that could meet the threshold. Takes the arguments of `estimate_jaccard`."""
        estimate, buckets = estimate_jaccard(*sketches_and_sizes)
        threshold = self.percent / 100
        return estimate + 1 / buckets >= threshold - STANDARD_ERRORS * np.sqrt(
            threshold * (1 - threshold) / buckets
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and HyperMinHash registers of each text's shingle set."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        sketches = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "registers": [row.tobytes() for row in compute_registers(shingle_sets)],
        }
        return pa.record_batch(sketches).to_struct_array()

    def bands(self, registers: str) -> Column:
        """Return the LSH band keys for a column of serialized registers."""

        @F.arrow_udf("array<bigint>")
        def band_keys_udf(serialized: pa.Array) -> pa.Array:
            keys = compute_band_keys(_to_register_matrix(serialized), self.band_size)
            return to_list_array(keys.ravel(), [keys.shape[1]] * len(keys))

        return band_keys_udf(registers)

    def plausible(
        self, left_col: str, right_col: str, left_size_col: str, right_size_col: str
    ) -> Column:
        """Apply `is_plausible` to two columns of serialized registers and two columns of set sizes."""

        @F.arrow_udf("boolean")
        def is_plausible_udf(
            a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array
        ) -> pa.Array:
            return pa.array(
                self.is_plausible(
                    _to_register_matrix(a),
                    _to_register_matrix(b),
                    a_size.to_numpy(),
                    b_size.to_numpy(),
                )
            )

        return is_plausible_udf(left_col, right_col, left_size_col, right_size_col)


def with_texts(rows: DataFrame, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Join `text` onto `rows` by `doc_id`. Only documents in the materialized `ids` are shuffled and joined."""
    matched_docs, _ = split_by_ids(docs.select("doc_id", "text").dropna(), ids)
    return lookup_join(rows, matched_docs.distinct(), "doc_id", "inner")


def spans_components() -> Column:
    """Return an aggregate that is true if a group has more than one distinct `label`."""
    return F.min("label") < F.max("label")


def verify_candidates(
    candidates: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with its other rows and return enough edges (a, b) to connect matching labels.

    `candidates` is a materialized (group, is_probe, doc_id, label, n_shingles, most_common). Rows
    with the same label are already connected, and `most_common` is an upper bound on the shingles a
    document shares with any document of another label. Large groups are split into tiles of bounded
    size, and pairs are only generated within a tile's task.
    """
    is_probe = F.col("is_probe")
    smaller_side_count = F.least(F.count_if(is_probe), F.count_if(~is_probe))
    docs_per_side = F.least(
        F.greatest(smaller_side_count, F.lit(LEAST_TILE_SIDE)), F.lit(MOST_TILE_SIDE)
    )

    def count_splits(side_filter: Column) -> Column:
        total_shingles = F.sum(
            F.when(side_filter, F.least("n_shingles", F.lit(TILE_SHINGLES)))
        )
        return F.ceil(
            F.greatest(
                total_shingles / TILE_SHINGLES, F.count_if(side_filter) / docs_per_side
            )
        )

    def select_by_side(probe_col: str, other_col: str) -> Column:
        return F.when(is_probe, F.col(probe_col)).otherwise(F.col(other_col))

    group_stats = candidates.groupBy("group").agg(
        count_splits(is_probe).alias("lanes"),
        count_splits(~is_probe).alias("chunks"),
        spans_components().alias("is_open"),
        F.min("n_shingles").alias("smallest"),
    )
    active_candidates = lookup_join(
        candidates,
        group_stats.filter("is_open AND lanes > 0 AND chunks > 0"),
        "group",
        "inner",
    )
    max_common = F.col("most_common")
    replicated = active_candidates.filter(
        similarity.is_reached(
            max_common, F.col("n_shingles"), F.greatest("smallest", max_common)
        )
    ).select(
        *candidates.columns,
        bucket(select_by_side("lanes", "chunks"), "doc_id").alias("own"),
        explode_buckets(select_by_side("chunks", "lanes")).alias("across"),
    )
    tile_assignments = replicated.withColumns(
        {
            "lane": select_by_side("own", "across"),
            "chunk": select_by_side("across", "own"),
        }
    )
    tiles = with_texts(
        tile_assignments.drop("own", "across"), docs, candidates
    ).groupBy("group", "lane", "chunk")
    return tiles.applyInArrow(
        lambda tile: _find_links_in_tile(tile, similarity), "a bigint, b bigint"
    )


def _find_links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    registers = compute_registers(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_probe = tile["is_probe"].to_numpy()
    max_common = tile["most_common"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(is_probe & (sizes > 0)):
        can_match = similarity.is_reached(
            np.minimum(max_common, max_common[probe]), sizes, sizes[probe]
        )
        candidates = np.flatnonzero(
            ~is_probe & (sizes > 0) & (labels != labels[probe]) & can_match
        )
        candidates = candidates[
            similarity.is_plausible(
                registers[candidates], registers[probe], sizes[candidates], sizes[probe]
            )
        ]
        if len(candidates):
            common = _count_common_shingles(
                shingle_sets[probe], [shingle_sets[i] for i in candidates]
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        similarity.is_reached(common, sizes[candidates], sizes[probe])
                    ]
                ]
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _count_common_shingles(
    probe_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidate_sets)
    is_common = (
        probe_set.take(np.searchsorted(probe_set, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(
        is_common,
        lengths_to_offsets([len(shingles) for shingles in candidate_sets])[:-1],
        dtype=np.int64,
    )
