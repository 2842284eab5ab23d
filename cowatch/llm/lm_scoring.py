"""Train a maximum-entropy language model on a full corpus and score texts with it.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. The counts of all
corpus tokens are kept in a table. The most frequent words form the vocabulary; out-of-vocabulary (OOV)
words share the probability of one symbol in proportion to their counts, which are looked up with a join.
"""

from collections.abc import Iterator
from contextlib import closing
from copy import deepcopy
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.llm.batches import (
    BroadcastModel,
    to_list_array,
    tokenize_lowercase,
    map_texts,
    lengths_to_offsets,
    pieces,
)
from cowatch.llm.maxent import END, FAN_OUT, OTHER, MaxEntModel
from cowatch.llm.text import null_to_empty
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, temporary_steps
from cowatch.sources.tables import write_table

# Sentinel for the end-of-text token in the word counts; real words are never empty.
END_WORD = ""
# Updates from all tasks are merged in blocks of this many weight rows.
ROWS_PER_BLOCK = 1024
SCORE_SUMS_SCHEMA = "struct<n_tokens: bigint, log_counts: double, log_chances: double, other_words: array<string>>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Size limits for the broadcast model, and the training schedule.

    The model has 2 ** `table_bits` weight rows and at most `vocabulary` words of at most
    `word_bytes` bytes. Longer words are counted and scored as OOV, regardless of their frequency.
    Each epoch processes the corpus in `merges` rounds, and task updates are merged after each round.
    """

    vocabulary: int = 1 << 17
    table_bits: int = 18
    epochs: int = 1
    merges: int = 2
    word_bytes: int = 128


@dataclass(frozen=True)
class Predictor:
    """The broadcast part of a language model: the vocabulary, per-symbol counts and weights."""

    words: pa.Array
    counts: np.ndarray
    maxent: MaxEntModel

    @classmethod
    def untrained(
        cls, words: pa.Array, counts: np.ndarray, smoothed_tokens: int, table_bits: int
    ) -> Self:
        """Return a predictor initialized to the unigram model with add-one smoothing."""
        smoothed_counts = counts + 1
        smoothed_counts[OTHER] = _count_oov_mass(smoothed_tokens, counts)
        return cls(words, counts, MaxEntModel.unigram(smoothed_counts, table_bits))

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated symbols of all texts, the symbol count per text, and the OOV (`OTHER`) words."""
        unique_words, word_ids, lengths = tokenize_lowercase(texts)
        positions = pc.index_in(self.words, unique_words).fill_null(-1).to_numpy()
        word_to_symbol = np.full(len(unique_words), OTHER)
        word_to_symbol[positions[positions >= 0]] = (
            OTHER + 1 + np.flatnonzero(positions >= 0)
        )
        symbols = word_to_symbol[word_ids]
        return (
            np.insert(symbols, lengths.cumsum(), END),
            lengths + 1,
            unique_words.take(word_ids[symbols == OTHER]),
        )

    def sums(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count, its OOV words, and the partial scores that don't need OOV word counts."""
        symbols, lengths, oov_words = self.symbols(texts)
        starts = lengths_to_offsets(lengths)[:-1]
        sums = {
            "n_tokens": lengths,
            "log_counts": np.add.reduceat(np.log10(self.counts[symbols] + 1), starts),
            "log_chances": np.add.reduceat(self.maxent.log10_chances(symbols), starts),
            "other_words": to_list_array(
                oov_words, np.add.reduceat(symbols == OTHER, starts, dtype=np.int64)
            ),
        }
        return pa.record_batch(sums).to_struct_array()


@dataclass(frozen=True)
class LanguageModel:
    """A predictor with the (word, n) table of all training tokens and the total and distinct token counts."""

    predictor: Predictor
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def smoothed_tokens(self) -> int:
        """Return the total token count after add-one smoothing, including the unknown word."""
        return self.tokens + self.distinct_tokens + 1

    def save(self, path: str) -> None:
        """Save the model as the tables `word_counts`, `symbols` and `weights`."""
        spark = self.word_counts.sparkSession
        maxent = self.predictor.maxent
        symbols = {
            "word": [END_WORD, None, *self.predictor.words.to_pylist()],
            "n": self.predictor.counts,
        }
        weights = {
            "weights": to_list_array(
                maxent.weights.ravel(), [FAN_OUT] * len(maxent.visits)
            ),
            "visits": maxent.visits,
        }
        write_table(self.word_counts, f"{path}/word_counts")
        for name, table in (
            ("symbols", pa.table(symbols)),
            ("weights", pa.table(weights)),
        ):
            write_table(
                spark.createDataFrame(
                    table.append_column("place", [np.arange(len(table))])
                ),
                f"{path}/{name}",
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        word_counts, *predictor_tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("word_counts", "symbols", "weights")
        )
        symbols, weights = (
            table.toArrow().sort_by("place") for table in predictor_tables
        )
        tokens, distinct_tokens = word_counts.agg(
            F.zeroifnull(F.sum("n")), F.count("*")
        ).first()
        words = symbols["word"][OTHER + 1 :].combine_chunks()
        counts = symbols["n"].to_numpy()
        predictor = Predictor.untrained(
            words, counts, tokens + distinct_tokens + 1, len(weights).bit_length() - 1
        )
        predictor.maxent.weights.flat = (
            weights["weights"].combine_chunks().flatten().to_numpy()
        )
        predictor.maxent.visits[:] = weights["visits"].to_numpy()
        return cls(predictor, word_counts, tokens, distinct_tokens)


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count all tokens, then fit the weights on the full corpus with distributed gradient updates.

    Duplicate rows are counted each time they occur. The weights vary slightly with how the corpus is partitioned.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, n bigint")
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_end = F.col("word") == END_WORD
    totals = (
        F.sum("n").alias("tokens"),
        F.count("*").alias("distinct"),
        F.max(F.when(is_end, F.col("n"))).alias("ends"),
    )
    is_eligible = F.octet_length("word").between(1, config.word_bytes)
    by_log2_count = word_counts.groupBy(F.length(F.bin("n")).alias("bits"))
    histogram = sorted(
        by_log2_count.agg(*totals, F.count_if(is_eligible).alias("eligible")).collect(),
        reverse=True,
    )
    tokens, distinct_tokens, end_count = (
        sum(row[name] or 0 for row in histogram)
        for name in ("tokens", "distinct", "ends")
    )

    # Sort only the log2 frequency buckets needed to fill the vocabulary. Words seen once are always
    # excluded, so that even a small corpus provides training examples for the OOV symbol.
    cumulative_counts = zip(histogram, accumulate(row["eligible"] for row in histogram))
    min_bits = next(
        (
            row["bits"]
            for row, running_total in cumulative_counts
            if running_total > config.vocabulary
        ),
        1,
    )
    frequent_words = word_counts.filter(
        is_eligible & (F.col("n") >= max(2 ** (min_bits - 1), 2))
    )
    vocabulary = (
        frequent_words.orderBy(F.desc("n"), "word").limit(config.vocabulary).toArrow()
    )
    words = vocabulary["word"].combine_chunks()
    counts = np.concatenate([[end_count, 0], vocabulary["n"].to_numpy()])
    predictor = Predictor.untrained(
        words, counts, tokens + distinct_tokens + 1, config.table_bits
    )
    for epoch in range(config.epochs):
        for shard in range(config.merges):
            _run_training_round(
                predictor,
                texts.filter(
                    bucket(F.lit(config.merges), F.lit(epoch), "text") == shard
                ),
            )
    return LanguageModel(predictor, word_counts, tokens, distinct_tokens)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row, including duplicates and null ids.

    `score` is the log10 probability of the text, and `base_score` is the same under the add-one unigram
    model. `n_known` counts the tokens seen in training. A null or empty text consists of only the end token.
    """
    spark = docs.sparkSession
    counts = model.predictor.counts
    sums = map_texts(
        Predictor.sums, BroadcastModel(spark, model.predictor), SCORE_SUMS_SCHEMA
    ).alias("sums")
    with temporary_steps(spark) as materialize_result:
        partial_scores = docs.select("doc_id", sums).select(
            "doc_id", "sums.*", F.monotonically_increasing_id().alias("row")
        )
        partial_scores = materialize(partial_scores)
        oov_words = partial_scores.select("row", F.explode("other_words").alias("word"))
        oov_stats = lookup_join(oov_words, model.word_counts, "word", "inner").groupBy(
            "row"
        )
        oov_stats = oov_stats.agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_found"),
        )
        joined = partial_scores.withColumn("n_other", F.size("other_words")).join(
            oov_stats, "row", "left"
        )

        def normalize_log_counts(count_col: str, total: int) -> Column:
            return F.zeroifnull("log_found") - F.col(count_col) * float(np.log10(total))

        n_known = (
            F.col("n_tokens")
            - F.col("n_other")
            + F.zeroifnull("n_found")
            - int(counts[END] == 0)
        )
        scores = joined.select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (
                F.col("log_counts")
                + normalize_log_counts("n_tokens", model.smoothed_tokens)
            ).alias("base_score"),
            (
                F.col("log_chances")
                + normalize_log_counts(
                    "n_other", _count_oov_mass(model.smoothed_tokens, counts)
                )
            ).alias("score"),
        )
        return materialize_result(
            scores.withColumn(
                "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
            )
        )


def _count_oov_mass(smoothed_tokens: int, counts: np.ndarray) -> int:
    """Return the total add-one smoothed count of all OOV words, including the unknown word."""
    return smoothed_tokens - int(counts.sum()) - np.count_nonzero(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch["text"]):
            unique_words, word_ids, _ = tokenize_lowercase(texts)
            words = pa.concat_arrays(
                [unique_words, pa.array([END_WORD], unique_words.type)]
            )
            yield pa.record_batch(
                {"word": words, "n": np.append(np.bincount(word_ids), len(texts))}
            )


def _run_training_round(predictor: Predictor, texts: DataFrame) -> None:
    """Train on each partition starting from the current weights, then merge the deltas into `predictor` in place.

    A task's delta for a row is weighted by the row's visit count in that task relative to its count across all
    tasks, both including prior visits. Deltas for rarely visited rows are therefore summed, while those for
    frequently visited rows are averaged.
    """
    broadcast_model = BroadcastModel(texts.sparkSession, predictor)
    maxent = predictor.maxent

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = broadcast_model.value.maxent
        local_model = deepcopy(broadcast_model.value.maxent)
        for batch in batches:
            for chunk in pieces(batch["text"]):
                local_model.learn(broadcast_model.value.symbols(chunk)[0])
        deltas = local_model.weights - initial_model.weights
        visits = local_model.visits - initial_model.visits
        for start_row in (
            np.unique(np.flatnonzero(visits) // ROWS_PER_BLOCK) * ROWS_PER_BLOCK
        ):
            yield _pack_updates(
                start_row,
                deltas[start_row:][:ROWS_PER_BLOCK],
                visits[start_row:][:ROWS_PER_BLOCK],
            )

    def merge_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start_row = key[0].as_py()
        prior_visits = broadcast_model.value.maxent.visits[start_row:][:ROWS_PER_BLOCK]
        weighted_sum, new_visits = 0.0, 0.0
        for batch in batches:
            for _, deltas, visits in _unpack_updates(batch):
                weighted_sum = weighted_sum + deltas * (prior_visits + visits)[:, None]
                new_visits = new_visits + visits.astype(np.float64)
        yield _pack_updates(
            start_row, weighted_sum / (prior_visits + new_visits)[:, None], new_visits
        )

    update_schema = "first bigint, changes binary, visits binary"
    with closing(broadcast_model):
        merged = (
            texts.mapInArrow(train_partition, update_schema)
            .groupBy("first")
            .applyInArrow(merge_updates, update_schema)
            .toArrow()
        )
    for start_row, deltas, visits in _unpack_updates(merged):
        maxent.weights[start_row:][:ROWS_PER_BLOCK] += deltas
        maxent.visits[start_row:][:ROWS_PER_BLOCK] += visits


def _pack_updates(
    start_row: int, deltas: np.ndarray, visits: np.ndarray
) -> pa.RecordBatch:
    packed = [deltas.astype(np.float16).tobytes()], [
        visits.astype(np.float32).tobytes()
    ]
    return pa.record_batch(
        [[int(start_row)], *packed], names=["first", "changes", "visits"]
    )


def _unpack_updates(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in blocks.to_pylist():
        deltas = np.frombuffer(block["changes"], np.float16).reshape(-1, FAN_OUT)
        yield block["first"], deltas, np.frombuffer(block["visits"], np.float32)
