"""Near-duplicate detection with banded HyperMinHash sketches.

Documents with identical shingle sets are deduplicated first. The rest are assigned to LSH buckets, one
per band of their registers. Buckets are never capped or expanded into all of their pairs:

1. Compare each member with the bucket's most central member. This takes linear time and resolves a
   cluster of near duplicates of any size.
2. In buckets that still span several components, keep a member only if enough of its shingles occur
   in any other component. This filter is linear and exact, and prunes documents that only share a passage.
3. Compare the remaining members with all members of other components, in tiles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.llm.batches import BroadcastModel, map_texts
from cowatch.llm.id_filter import split_by_ids
from cowatch.llm.similarity import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    verify_candidates,
    spans_components,
    with_texts,
)
from cowatch.operators.connectivity import connected_components
from cowatch.operators.joins import lookup_join
from cowatch.operators.ordering import top_n_per_group
from cowatch.runtime import materialize, temporary_steps


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return a materialized (doc_id, n_shingles, component_id, kept) for every row.

    `component_id` is the smallest ID in the connected component, and that document is `kept`. Every edge is
    verified on the full shingle sets. Texts without words match nothing. Rows with a null ID also match
    nothing and are kept. Rows that share an ID count as one document, with the edges of all its texts.
    """
    spark = docs.sparkSession
    sketch = map_texts(
        SimilarityConfig.sketch, BroadcastModel(spark, config), SKETCH_SCHEMA
    ).alias("sketch")
    with temporary_steps(spark) as materialize_result:
        sketches = materialize(
            docs.select("doc_id", sketch).select("doc_id", "sketch.*")
        )
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_sketches = valid_sketches.groupBy(
            "digest", "n_shingles", "registers"
        ).agg(F.min("doc_id").alias("doc_id"))
        unique_sketches = materialize(unique_sketches)
        canonical_ids = unique_sketches.select(
            "digest", F.col("doc_id").alias("original")
        )
        duplicate_edges = lookup_join(
            valid_sketches.select("doc_id", "digest"), canonical_ids, "digest"
        ).drop("digest")
        duplicate_edges = materialize(duplicate_edges.filter("doc_id != original"))

        members = _get_bucket_members(unique_sketches, config)
        edges = verify_candidates(
            _build_center_candidates(members, unique_sketches, config), docs, config
        )
        components = connected_components(edges.union(duplicate_edges))
        labeled = _relabel_components(
            sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("label")),
            components,
        )
        unresolved = _get_unresolved_members(members, components)
        if not unresolved.isEmpty():
            edges = verify_candidates(
                _build_cross_component_candidates(unresolved, docs, config),
                docs,
                config,
            )
            labeled = _relabel_components(labeled, connected_components(edges))

        assignments = labeled.withColumnRenamed("label", "component_id")
        return materialize_result(
            assignments.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per near-duplicate group, choosing the smallest ID, then the greatest text."""
    id_counts = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    affected, unaffected = split_by_ids(docs, duplicate_ids)
    affected_rows = affected.select("doc_id", "text", F.struct("*").alias("row"))
    retained_rows = lookup_join(
        affected_rows, duplicate_ids.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    return unaffected.union(
        top_n_per_group(retained_rows, ["doc_id"], [F.desc("text")], 1).select("row.*")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.toDF("label", "joined"), "label")
    return joined.withColumn("label", F.coalesce("joined", "label")).drop("joined")


def _center_value(column: str) -> Column:
    """Aggregate a bucket to `column` of its center: the member with the most collisions across all its buckets."""
    return F.min_by(column, F.struct(-F.col("meetings"), "doc_id"))


def _get_bucket_members(
    unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, n_shingles, bucket, size, meetings) for buckets with more than one shingle set."""
    banded = unique_sketches.select(
        "doc_id", "n_shingles", F.explode(config.bands("registers")).alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = lookup_join(banded, shared_buckets, "bucket", "inner")
    return materialize(
        members.withColumn("meetings", F.sum("size").over(Window.partitionBy("doc_id")))
    )


def _build_center_candidates(
    members: DataFrame, unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one candidate group per center: the center as the probe, plus the members with similar sketches."""
    centers = members.groupBy("bucket").agg(_center_value("doc_id").alias("centre"))
    pairs = (
        lookup_join(members, centers, "bucket")
        .select("centre", "doc_id")
        .filter("centre != doc_id")
    )
    sketches = unique_sketches.select("doc_id", "registers", "n_shingles")
    pairs = pairs.repartition("doc_id").distinct().join(sketches, "doc_id")
    pairs = lookup_join(
        pairs, sketches.toDF("centre", "centre_registers", "centre_shingles"), "centre"
    )
    is_plausible = config.plausible(
        "registers", "centre_registers", "n_shingles", "centre_shingles"
    )
    unpivot_pair = F.expr(
        "stack(2, true, centre, centre_shingles, false, doc_id, n_shingles) AS (is_probe, id, n)"
    )
    candidates = pairs.filter(is_plausible).select("centre", unpivot_pair).distinct()
    return materialize(
        _to_candidates(candidates.select("centre", "is_probe", "id", "id", "n", "n"))
    )


def _to_candidates(df: DataFrame) -> DataFrame:
    return df.toDF("group", "is_probe", "doc_id", "label", "n_shingles", "most_common")


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span components, skipping two-member buckets (already compared)."""
    labeled = _relabel_components(
        members.filter(F.col("size") > 2).withColumn("label", F.col("doc_id")),
        components,
    )
    buckets = labeled.groupBy("bucket").agg(
        _center_value("label").alias("centre_label"),
        spans_components().alias("is_mixed"),
    )
    return materialize(
        lookup_join(labeled, buckets.filter("is_mixed"), "bucket", "inner")
    )


def _build_cross_component_candidates(
    unresolved: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate groups, by bucket, of the members that could still match another component.

    Only members outside the center's component are probes, so that component is never compared with
    itself. The smaller set of a matching pair always has *high overlap*: it shares enough shingles to match a
    set of its own size. Each bucket is therefore split into two groups, so two low-overlap sets are never compared.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("most_common")
    eligible = unresolved.join(
        _compute_overlap_bounds(unresolved, docs, config), ["doc_id", "n_shingles"]
    )
    high_overlap = config.is_reached(max_overlap, size, size)
    outside_center = F.col("label") != F.col("centre_label")
    role_conditions = {
        (0, True): outside_center,
        (0, False): high_overlap,
        (1, True): outside_center & high_overlap,
        (1, False): ~outside_center & ~high_overlap,
    }
    roles = [
        F.when(condition, F.struct(F.lit(subgroup), F.lit(is_probe)))
        for (subgroup, is_probe), condition in role_conditions.items()
    ]
    exploded = eligible.select(
        "*", F.inline(F.array_compact(F.array(roles))).alias("part", "is_probe")
    )
    candidates = exploded.select(
        F.xxhash64("bucket", "part"), "is_probe", "doc_id", "label", size, max_overlap
    )
    return materialize(_to_candidates(candidates))


def _compute_overlap_bounds(
    unresolved: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, n_shingles, most_common) for the sets that could match another unresolved component.

    The overlap with a set of a given size is bounded by the shingles that occur both in another component and
    in some set of at most that size. `most_common` is the largest such bound that meets the similarity threshold.
    """
    texts = with_texts(
        unresolved.select("doc_id", "label").distinct(), docs, unresolved
    )
    shingles = map_texts(
        SimilarityConfig.shingles,
        BroadcastModel(docs.sparkSession, config),
        "array<bigint>",
    )
    shingle_sets = materialize(texts.select("doc_id", "label", shingles.alias("set")))
    doc_shingles = shingle_sets.select(
        "doc_id", "label", F.size("set").cast("long").alias("n_shingles"), "set"
    )
    doc_shingles = doc_shingles.withColumn("shingle", F.explode("set")).drop("set")
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        spans_components().alias("is_foreign"), F.min("n_shingles").alias("smallest")
    )
    shared_shingles = lookup_join(
        doc_shingles, shingle_stats.filter("is_foreign"), "shingle", "inner"
    ).groupBy("doc_id", "n_shingles", "smallest")
    size = F.col("n_shingles")
    overlap = F.col("common")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("doc_id", size).orderBy("smallest")
    )
    bounds_by_size = shared_shingles.count().withColumn(
        "common", F.least(cumulative_count, size)
    )
    qualifying_bounds = bounds_by_size.filter(
        config.is_reached(overlap, size, F.greatest("smallest", overlap))
    )
    return qualifying_bounds.groupBy("doc_id", size).agg(
        F.max(overlap).alias("most_common")
    )
