"""Queries that apply the corpus operators to the `documents` and `conversations` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm import byte_bpe
from cowatch.llm.chat import build_prefix_examples
from cowatch.llm.imatch import build_lexicon, compute_fingerprints
from cowatch.llm.language_id import identify_language, train_language_id_models
from cowatch.llm.line_dedup import dedup_lines
from cowatch.llm.lm_scoring import score_documents, train_language_model
from cowatch.llm.mixing import assign_cyclic_weights, plan_mix
from cowatch.llm.near_dedup import find_near_duplicates
from cowatch.llm.quality import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from cowatch.llm.tables import (
    BYTE_RANKS,
    PIECE_MODEL,
    load_conversations,
    load_documents,
    get_tokenizer_path,
)
from cowatch.llm.token_counts import count_tokens
from cowatch.runtime import materialize

SOURCE_WEIGHTS = (3, 1, 2)


def _is_held_out(folds: int) -> Column:
    """Flag one in `folds` documents as held out, using a CRC32 of the ID so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 4,096-token context window."""
    return count_tokens(
        load_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    docs = load_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with all preceding turns as context."""
    return build_prefix_examples(load_conversations(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(load_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the same corpus."""
    docs = load_documents(spark, data_dir)
    return compute_fingerprints(docs, build_lexicon(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    return dedup_lines(load_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failed rules, then apply the base and prose policies."""
    rule_results = materialize(
        evaluate_rules(load_documents(spark, data_dir)).drop("text")
    )
    policy_results = apply_policy(rule_results).withColumn(
        "base_failed", ~BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_cols, *policy_results.drop(*leading_cols).columns
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each quality rule, the documents and words rejected by that rule alone."""
    return compute_rule_ablations(evaluate_rules(load_documents(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = load_documents(spark, data_dir, "source")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the labels of three quarters of the corpus."""
    docs = load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    return identify_language(
        docs, train_language_id_models(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of the token IDs and the decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    decoded = byte_bpe.decode(
        byte_bpe.encode(load_documents(spark, data_dir), ranks_path, packed=True),
        ranks_path,
    )
    checksums = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *checksums)
