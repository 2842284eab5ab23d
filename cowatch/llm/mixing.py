"""Mix data sources according to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.quotas import find_sampling_cutoffs
from cowatch.llm.text import WORD_PATTERN, count_matches, null_to_empty
from cowatch.operators.joins import lookup_join
from cowatch.operators.ordering import with_row_number
from cowatch.runtime import materialize, release_checkpoints, temporary_steps


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: `share` times the corpus size, with each source capped at `max_epochs` epochs."""

    share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def allocate_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add `target` to a materialized table of `source_size` and `weight`, using water-filling.

    The budget is allocated by weight. Sources that exceed their limit are capped, and the remainder is
    reallocated until no more sources reach their cap. If all are capped, the mix is smaller than requested.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = budget.max_epochs * size
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        aggregates = (
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        )
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            *map(F.zeroifnull, aggregates)
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = max(
            words_per_weight,
            (budget.share * total_words - budget.max_epochs * capped_words)
            / uncapped_weight,
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, copies) for each row of `docs`, which needs a `source` column.

    `size` is the word count, `target` is the source's target word count, and `taken` is `copies` times `size`.
    Every document is included once per full epoch of its source. For the remaining partial epoch,
    documents are sampled in seeded hash order while they fit, followed by the one that best fills the
    remaining quota. A source therefore misses its target by at most half a document, usually by a few words.

    `weights` is (source, weight). Null is treated as a regular source, duplicate weight rows are summed, and
    sources with no positive weight or no words are excluded. Duplicate document rows are sampled together.
    The texts are scanned once; all later steps use only their sizes.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs, budget))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    planned = _add_copy_counts(doc_sizes, doc_sizes, weights, budget)
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return the mixed dataset: each row, unchanged, repeated according to `copies` from `plan_mix`.

    Texts are shuffled only if there are too many sources to broadcast the plan.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs, budget))
    planned = _add_copy_counts(
        docs.select(F.struct("*").alias("row"), _stratum_key(), _sampling_hash(budget)),
        doc_sizes,
        weights,
        budget,
    )
    release_checkpoints(doc_sizes)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _stratum_key() -> Column:
    """Return a non-null join key for `source` that distinguishes null from the empty string."""
    return null_to_empty(F.concat(F.lit("="), "source")).alias("stratum")


def _sampling_hash(budget: MixBudget) -> Column:
    return F.xxhash64(F.lit(budget.seed), "doc_id", "text").alias("draw")


def _compute_doc_sizes(docs: DataFrame, budget: MixBudget) -> DataFrame:
    return docs.select(
        "doc_id",
        _stratum_key(),
        _sampling_hash(budget),
        count_matches("text", WORD_PATTERN).alias("size"),
    )


def _add_copy_counts(
    df: DataFrame, doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Add the per-source plan and `copies` to rows with `stratum` and `draw`. `doc_sizes` must be materialized."""
    with temporary_steps(df.sparkSession) as materialize_result:
        planned = lookup_join(
            df, materialize_result(_plan_sources(doc_sizes, weights, budget)), "stratum"
        )
    in_partial_epoch = (F.col("draw") < F.col("last_draw")) | (
        F.col("draw") == F.col("filler")
    )
    return planned.withColumn(
        "copies", F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_stratum_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stratum", "left")
    )
    sources = allocate_targets(materialize(sources.fillna({"weight": 0.0})), budget)
    sources = sources.withColumn(
        "epochs",
        F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int"),
    )
    quotas = sources.select(
        "stratum",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("quota"),
    )
    unsampled = lookup_join(
        doc_sizes, materialize(find_sampling_cutoffs(doc_sizes, quotas)), "stratum"
    ).filter("draw >= last_draw")
    quota_error = F.abs(F.col("size") - F.col("gap"))
    best_fit_hash = F.when(
        F.min(quota_error) <= F.min("gap"),
        F.min_by("draw", F.struct(quota_error, "draw")),
    )
    return sources.join(
        unsampled.groupBy("stratum", "last_draw").agg(best_fit_hash.alias("filler")),
        "stratum",
        "left",
    )
