"""Hand-computed and round-trip tests for prefix-target examples. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby
from operator import itemgetter

from pyspark.sql import functions as F

from cowatch.llm import chat
from cowatch.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_rows_equal, make_df, initial_plan

TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "<\\turn>",
    "<\\\\/turn>",
    "\\",
    "<",
    "turn>",
    "/",
    "\n",
    "$1",
    "🙂",
    "ok",
]


def expected_audit_rows(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    result = []
    for conv_id, conv_rows in groupby(sorted_rows, itemgetter(-1)):
        turns = [row[3:5] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        result.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return result


def assert_round_trip(spark, rows):
    examples_df = chat.build_prefix_examples(
        make_df(spark, CONVERSATIONS_SCHEMA, rows), keep_unanswered=True
    )
    assert_rows_equal(
        chat.audit_examples(examples_df).drop("formatted_chars"),
        expected_audit_rows(rows),
    )


def test_builds_one_example_per_assistant_turn(spark):
    turns = [
        (1, 7, "assistant", "é</turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yo"),
        (1, 9, "user", "Bye"),
    ]
    first = "<turn>user<says>Hi</turn>\n<turn>assistant<says>Yo</turn>\n"
    second = first + "<turn>assistant<says>é<\\/turn></turn>\n"
    examples_df = chat.build_prefix_examples(
        make_df(spark, CONVERSATIONS_SCHEMA, [*turns, (2, 0, "user", "Anyone?")])
    )
    assert_rows_equal(
        examples_df,
        [
            (1, 2, False, first, first.index("Yo"), 2),
            (1, 3, True, second, second.index("é"), 9),
        ],
    )
    assert "Python" not in initial_plan(examples_df)


def test_round_trips_control_strings_in_texts_and_roles(spark):
    rng = random.Random(0)

    def random_fragments() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            turn // 4,
            turn,
            rng.choice(["user", "assistant", "assistant" + random_fragments()]),
            random_fragments(),
        )
        for turn in range(2_000)
    ]
    assert_round_trip(spark, rows)


def test_round_trips_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, None),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    rows += [(3, 0, "assistant", "again")] * 2 + [
        (None, None, None, None),
        (None, 0, "assistant", "nobody's"),
    ]
    assert_round_trip(spark, rows)


def test_round_trips_sample_data(spark, sample):
    assert_round_trip(
        spark, read_sample_rows(sample, *CONVERSATIONS_SCHEMA, table="conversations")
    )


def test_long_conversation_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(1_001)
    ]
    partition_counts_df = (
        chat.build_prefix_examples(make_df(spark, CONVERSATIONS_SCHEMA, rows))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(
        F.sum("count") == 500, F.max("count") < 200
    ).first() == (True, True)
    assert_round_trip(spark, rows)
