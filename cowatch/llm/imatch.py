"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004), using only built-ins.

Each text is reduced to its distinct mid-frequency terms, so word order, stop words and typos are
ignored. Each fingerprint component hashes the terms that fall in one random subset of the lexicon.
The first subset is the full lexicon; each subsequent subset is smaller and tolerates larger edits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import uniform_hash
from cowatch.llm.text import bind_once, extract_lowercase_terms, null_to_empty
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize

# Each subset is `THINNING` times the size of the previous one, down to a thousandth of the lexicon.
SUBSETS, THINNING = 32, 0.8
# Number of hex digits in each fingerprint component after the first, which has 64 bits.
SUBSET_BITS = 8
# Fewer lexicon terms cannot reliably identify a text, so the first component falls back to the full-text hash.
MIN_TERMS = 5
# Larger lexicons use a shuffle join instead of a broadcast join.
MOST_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return materialized (term, idf) rows for terms with an inverse document frequency in [`min_idf`, `max_idf`].

    `term` is a 64-bit hash and `idf` is ln(rows / rows containing the term). The defaults keep terms found in
    1 in 10 to 1 in 10,000 documents. Terms that occur in only one row cannot produce a match and are dropped.
    """
    terms = docs.select(F.explode(_distinct_terms()).alias("term"))
    doc_freqs = (
        terms.groupBy(F.xxhash64("term").alias("term"))
        .count()
        .filter(F.col("count") > 1)
    )
    term_idfs = doc_freqs.select(
        "term", F.log(docs.count() / F.col("count")).alias("idf")
    )
    return materialize(term_idfs.filter(F.col("idf").between(min_idf, max_idf)))


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return `keys`, `n_terms` (lexicon terms only) and `fingerprint` for each distinct combination of keys and text.

    Identical texts get identical fingerprints, and null keys are treated as regular values. A fingerprint
    is one hex hash per subset, joined by dashes; a component is empty if the text has no term in that
    subset. No shuffle is needed if `docs` is partitioned by one of the keys and the lexicon is broadcast.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, "text", F.xxhash64(null_to_empty("text"))).toDF(
        *key_aliases, "text", "text_hash"
    )
    terms = texts.select(
        *key_aliases,
        "text_hash",
        F.posexplode_outer(_distinct_terms()).alias("at", "term"),
    )
    term_codes = lexicon.select("term", _encode_term(seed).alias("code"))
    if lexicon.count() <= MOST_BROADCAST_TERMS:
        term_codes = F.broadcast(term_codes)
    joined = lookup_join(
        terms.withColumn("term", F.xxhash64("term")), term_codes, "term"
    )
    matched_or_first = joined.filter(
        F.col("code").isNotNull() | (F.zeroifnull("at") == 0)
    )
    doc_codes = matched_or_first.groupBy(*key_aliases, "text_hash").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )

    primary_hash = F.hex(
        F.when(F.size("codes") >= MIN_TERMS, F.xxhash64("codes")).otherwise(
            F.col("text_hash")
        )
    )
    subset_hashes = (
        _subset_hash(F.col("codes"), subset) for subset in range(1, SUBSETS)
    )
    result = doc_codes.select(
        *key_aliases, F.size("codes"), F.concat_ws("-", primary_hash, *subset_hashes)
    )
    return result.toDF(*keys, "n_terms", "fingerprint")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    The result is 1 only for equal fingerprints. A component matches once its subset is small enough to
    exclude the terms in which the texts differ, and is empty once it excludes all of their terms. Each
    non-empty matching component therefore represents one factor of `THINNING` between the total number
    of terms and the number of differing terms.
    """
    component_matches = F.zip_with(
        F.split(left, "-"), F.split(right, "-"), lambda a, b: (a == b) & (a != "")
    )

    def estimate_similarity(matches: Column) -> Column:
        return F.when(matches[0], 1.0).otherwise(
            1 - F.pow(F.lit(THINNING), F.array_size(F.array_remove(matches, False)))
        )

    return bind_once(component_matches, estimate_similarity)


def _distinct_terms() -> Column:
    return F.array_distinct(extract_lowercase_terms("text"))


def _encode_term(seed: int) -> Column:
    """Return a lexicon term's hash with its low bits replaced by a subset membership bitmask."""
    random_values = (
        uniform_hash("term", F.lit(seed), F.lit(subset)) for subset in range(SUBSETS)
    )
    bits = (
        F.when(value < THINNING**subset, 1 << subset).otherwise(0)
        for subset, value in enumerate(random_values)
    )
    return sum(bits, F.col("term").bitwiseAND(-1 << SUBSETS))


def _subset_hash(codes: Column, subset: int) -> Column:
    """Hash the sorted term codes that belong to `subset`, or return an empty string if there are none."""

    def hash_codes(subset_codes: Column) -> Column:
        return F.when(
            F.size(subset_codes) > 0,
            F.right(F.hex(F.xxhash64(subset_codes)), F.lit(SUBSET_BITS)),
        ).otherwise("")

    return bind_once(
        F.filter(codes, lambda code: code.bitwiseAND(1 << subset) > 0), hash_codes
    )
