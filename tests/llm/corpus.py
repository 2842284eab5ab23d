"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cowatch.sources.tables import table_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Return lines of random words. Texts generated from different seeds share no phrases."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Twice the same five words",
    "twice  the\tsame five\nWORDS ",
    "Éa éa non breaking and\x85others\x1c\x00 漢字かな 🙂🙂 é ▁▁ ﬁ",
    "<s> </s> <unk> <0x41> <|endoftext|> it's they'LL 12,345.6   \n\n  x",
    "a a a a a a a a a a a a\na a\na a\n\n\n \n \n#$%",
    random_text(-1, 60_000),
]
# Edge-case texts, followed by rows with null ids, a duplicate row, and an id with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    *[(None, None), (None, random_text(-2, 30)), (None, random_text(-2, 30))],
    *[(2**62, random_text(-3, 30))] * 2,
    *[(50, random_text(-4, 30)), (50, random_text(-5, 30))],
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(ASCII_LOWER))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def read_sample_rows(
    sample_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    arrow_table = pq.read_table(
        table_path(sample_dir, table), columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*arrow_table.to_pydict().values()))
