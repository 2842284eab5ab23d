"""Bitmap pre-filter that avoids shuffling the text of documents that cannot match a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of ids.
BITMAP_WORDS = 1 << 21


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents, without shuffling them, into those whose `doc_id` may be in `ids` and definite non-matches.

    Null ids never match. Above roughly 100 million ids the bitmap saturates, and the first DataFrame
    contains more and more false positives, which the caller's exact join must resolve.
    """
    word_index = F.pmod(F.xxhash64(F.shiftright("doc_id", 6)), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), word_index.alias("word"), bit_mask.alias("bit")
    )
    keyed_docs = keyed_docs.join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.zeroifnull(F.col("bits").bitwiseAND(F.col("bit"))) != 0
    return keyed_docs.filter(is_candidate).select("row.*"), keyed_docs.filter(
        ~is_candidate
    ).select("row.*")
