"""Line deduplication by pairwise alignment: remove blocks of lines that already occur in an earlier document.

Candidate pairs are found by joining on line hashes. A line's *key* is its hash, combined with those of
the following lines if it is too short to form a block by itself. Each document is paired only with the
first document containing each of its keys, so the number of pairs never exceeds the number of lines,
however frequent a line is. It is aligned first with the partner matched on its rarest key, which is the
most likely source; partners matched on more frequent keys are aligned against the remaining lines.

Alignment runs on fixed-size pages of hashes, so neither long nor heavily duplicated documents cause task skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.id_filter import split_by_ids
from cowatch.llm.patience import patience_diff
from cowatch.llm.text import WHITESPACE_PATTERN, WHITESPACE_CHARS, bind_once
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, temporary_steps

PAGE_LINES = 128


def dedup_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Return every row with duplicate blocks removed from `text` and their line count in `n_lines_deleted`.

    A duplicate block is a run of lines with at least `min_words` words that also occurs in a document
    with a smaller id. Lines are trimmed before comparison; blank lines don't interrupt a block and are
    removed with it. The first occurrence of every line is kept, and an exact copy is left with no words.

    Duplicates within a single document are kept. Rows with the same id are not deduplicated against
    each other, and rows with a null id or text pass through unchanged.
    """
    with temporary_steps(docs.sparkSession) as materialize_result:
        pages = materialize(_split_into_pages(docs, min_words))
        candidates = _partners(pages).join(pages, "page")
        line_numbers = F.arrow_udf(_find_duplicate_line_numbers, "array<int>")(
            "lines", "partners"
        )
        duplicates = candidates.select(
            "page.doc_id", "page.text_hash", line_numbers.alias("numbers")
        )
        deleted_lines = F.array_distinct(F.flatten(F.collect_list("numbers")))
        deletions = materialize_result(
            duplicates.groupBy("doc_id", "text_hash").agg(
                deleted_lines.alias("deleted")
            )
        )

    affected, unaffected = split_by_ids(docs.drop("n_lines_deleted"), deletions)
    rows = affected.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    text = F.coalesce(
        bind_once(F.split("row.text", "\n"), _remove_deleted_lines), "row.text"
    )
    deduped = lookup_join(rows, deletions, ["doc_id", "text_hash"]).withColumn(
        "row", F.col("row").withField("text", text)
    )
    deduped = deduped.select(
        "row.*", F.zeroifnull(F.array_size("deleted")).alias("n_lines_deleted")
    )
    return deduped.union(unaffected.select("*", F.lit(0)))


def _remove_deleted_lines(lines: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


def _split_into_pages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (page, lines): each text's non-blank lines as (number, hash, key), split into overlapping pages."""

    def summarize_line(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, WHITESPACE_PATTERN, min_words)).alias("words")
        return F.when(
            line != "",
            F.struct(
                line_number.alias("number"), F.xxhash64(line).alias("hash"), word_count
            ),
        )

    def extend_block(acc: Column, line: Column) -> Column:
        extended = acc.withField("hash", F.xxhash64(acc["hash"], line["hash"]))
        extended = extended.withField("words", acc["words"] + line["words"])
        return F.when(acc["words"] >= min_words, acc).otherwise(extended)

    def add_keys(lines: Column) -> Column:
        def add_key(line: Column, index: Column) -> Column:
            next_lines = F.slice(lines, index + 2, min_words - 1)
            key = F.aggregate(
                next_lines,
                line,
                extend_block,
                lambda acc: F.when(acc["words"] >= min_words, acc["hash"]),
            )
            return F.struct(
                line["number"].alias("number"),
                line["hash"].alias("hash"),
                key.alias("key"),
            )

        return F.transform(lines, add_key)

    def paginate(lines: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(lines), F.lit(1)), F.lit(PAGE_LINES)
        )
        return F.transform(
            starts, lambda start: F.slice(lines, start, PAGE_LINES + min_words)
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
    )
    lines = bind_once(F.array_compact(F.transform(trimmed, summarize_line)), add_keys)
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    ).dropna()
    pages = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(bind_once(lines, paginate)).alias("number", "lines"),
    )
    return pages.select(
        F.struct("doc_id", "text_hash", "number").alias("page"), "lines"
    ).distinct()


def _partners(pages: DataFrame) -> DataFrame:
    """Return (page, partners): the lines of the earlier pages where a page's keys first occur, rarest key first."""
    line_keys = F.array_compact(F.slice("lines.key", 1, PAGE_LINES))
    page_keys = pages.select(
        "page", F.explode(F.array_distinct(line_keys)).alias("key")
    )
    key_stats = page_keys.groupBy("key").agg(
        F.min("page").alias("partner"), F.count("*").alias("holders")
    )
    matches = lookup_join(
        page_keys, key_stats.filter(F.col("holders") > 1), "key", "inner"
    ).filter("partner.doc_id < page.doc_id")
    pairs = matches.groupBy("page", "partner").agg(F.min("holders").alias("holders"))
    pairs_with_lines = lookup_join(pairs, pages.toDF("partner", "lines"), "partner")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "partner", "lines")))
    return pairs_with_lines.groupBy("page").agg(rarest_first["lines"].alias("partners"))


def _find_duplicate_line_numbers(pages: pa.Array, partners: pa.Array) -> pa.Array:
    line_numbers = (
        _align_lines(page.as_py(), partner_pages.as_py())
        for page, partner_pages in zip(pages, partners)
    )
    return pa.array(line_numbers, pa.list_(pa.int32()))


def _align_lines(lines: list[dict], partners: list[list[dict]]) -> list[int]:
    """Return the line numbers of the blocks in a page that align with its partner pages.

    A single diff preserves line order, so it is rerun on the unmatched lines to find moved and repeated blocks.
    """
    unmatched_keys = [line["key"] for line in lines[:PAGE_LINES]]
    deleted_lines = set()
    for theirs in partners:
        while matches := set(
            patience_diff(unmatched_keys, [line["key"] for line in theirs[:PAGE_LINES]])
        ):
            for our_idx, their_idx in matches:
                unmatched_keys[our_idx] = None
                if (our_idx - 1, their_idx - 1) not in matches:
                    first, last = (
                        _find_block_end(lines, theirs, our_idx, their_idx, step)
                        for step in (-1, 1)
                    )
                    deleted_lines.update(range(first, last + 1))
    return sorted(deleted_lines)


def _find_block_end(
    ours: list[dict], theirs: list[dict], our_idx: int, their_idx: int, step: int
) -> int:
    """Extend a match in the direction of `step` while the hashes are equal, and return the last matching line number."""
    while (
        0 <= our_idx < len(ours)
        and 0 <= their_idx < len(theirs)
        and ours[our_idx]["hash"] == theirs[their_idx]["hash"]
    ):
        our_idx = our_idx + step
        their_idx = their_idx + step
    return ours[our_idx - step]["number"]
