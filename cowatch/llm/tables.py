"""Input tables and vocabulary files for the corpus queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from cowatch.sources.tables import read_table, table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
CONVERSATIONS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read `doc_id`, `text` and any `extra_columns` from the documents table in `data_dir`."""
    schema = {
        name: DOCUMENTS_SCHEMA[name] for name in ("doc_id", "text", *extra_columns)
    }
    return read_table(spark, table_path(data_dir, "documents"), schema)


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table in `data_dir`, with one row per turn."""
    return read_table(
        spark, table_path(data_dir, "conversations"), CONVERSATIONS_SCHEMA
    )
