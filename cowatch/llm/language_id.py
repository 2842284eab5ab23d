"""Compression-based language identification: predict the language whose PPM model gives the shortest code length."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.batches import BroadcastModel, map_texts
from cowatch.llm.ppm import MAX_ORDER, ContextTree, iter_byte_ngrams
from cowatch.llm.quotas import find_sampling_cutoffs
from cowatch.llm.text import expand_struct
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, temporary_steps

ORDER, SAMPLE_BYTES = 3, 16 << 20
# Larger models are rejected because every task loads all of them and scores each text against each one.
MOST_LANGUAGES, MOST_GRAMS = 2_000, 20_000_000
UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def of(cls, ngram_counts: DataFrame) -> Self:
        """Build the models from the materialized output of `count_language_ngrams`, after validating its size."""
        num_languages, num_ngrams = ngram_counts.agg(
            F.count_distinct("lang"), F.count("*")
        ).first()
        if num_languages > MOST_LANGUAGES or num_ngrams > MOST_GRAMS:
            raise ValueError(
                f"{num_languages} languages with {num_ngrams} grams exceed the limits of {MOST_LANGUAGES} and {MOST_GRAMS}; "
                "check the labels, or lower the order or the sample size"
            )
        counts = ngram_counts.toArrow().to_pandas()
        order = int(max(counts["order"], default=0))
        ngrams_by_lang = {
            lang: group[["gram", "n"]].to_numpy().T
            for lang, group in counts.groupby("lang", sort=True)
        }
        return cls(
            order,
            {
                lang: ContextTree(*arrays, order)
                for lang, arrays in ngrams_by_lang.items()
            },
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (columns) under each language model (rows)."""
        bits = np.zeros((len(self.trees), len(texts)))
        for text_indices, ngrams in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_bits, tree in zip(bits, self.trees.values()):
                lang_bits += np.bincount(
                    text_indices,
                    tree.code_lengths(unique_ngrams)[ngram_indices],
                    len(texts),
                )
        return bits

    def judge(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        predictions = {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / pc.binary_length(texts).to_numpy().clip(min=1),
        }
        return pa.record_batch(predictions).to_struct_array()


def train_language_id_models(
    labelled_docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModels:
    """Train one model per language directly from the output of `count_language_ngrams`."""
    with temporary_steps(labelled_docs.sparkSession):
        return LanguageModels.of(
            materialize(count_language_ngrams(labelled_docs, order, sample_bytes))
        )


def count_language_ngrams(
    labelled_docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Return (lang, gram, n, order): per-language counts of byte n-grams with `order` bytes of context.

    Only rows with a non-null `lang` and at least one letter are used. For each language, whole, distinct
    texts are sampled in hash order until they fill an equal share of `sample_bytes`. The last sampled
    text may exceed that quota.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, ngrams in iter_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = _sample_per_language(labelled_docs, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.lit(order).alias("order")
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to every row, based only on its text and without a shuffle.

    `score` is the posterior probability of the predicted language among the trained languages; ties are
    broken by language name. A high `bits_per_byte` means that no model fits the text well. The prediction
    is `und` with score 0 if the text is null or has no letters, or if no languages were trained.
    """
    prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        PREDICTION_SCHEMA
    )
    if models.trees:
        model_output = map_texts(
            LanguageModels.judge,
            BroadcastModel(docs.sparkSession, models),
            PREDICTION_SCHEMA,
        )
        prediction = F.when(
            F.col("text").rlike(LETTER_PATTERN), model_output
        ).otherwise(prediction)
    return expand_struct(docs, prediction)


def _sample_per_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    hashed_docs = valid_docs.select(
        F.col("lang").alias("stratum"), F.xxhash64("text").alias("draw"), "text"
    )
    text_sizes = materialize(
        hashed_docs.select(
            "stratum", "draw", F.octet_length("text").alias("size")
        ).distinct()
    )
    language_sizes = materialize(
        text_sizes.groupBy("stratum").agg(F.sum("size").alias("size"))
    )
    quota = F.least("size", F.lit(sample_bytes / max(language_sizes.count(), 1)))
    cutoffs = materialize(
        find_sampling_cutoffs(
            text_sizes, language_sizes.select("stratum", quota.alias("quota"))
        )
    )
    sampled = lookup_join(hashed_docs, cutoffs, "stratum", "inner").where(
        F.col("draw") <= F.col("last_draw")
    )
    return sampled.select(F.col("stratum").alias("lang"), "text").distinct()
