"""Chat formatting by prefix-target expansion, in built-in expressions only.

A turn is written as `<turn>role<says>text</turn>` and a line break. Where a role or text itself holds
one of these three markers, a backslash goes after its `<`; where there are backslashes already, one
more. Nothing else is altered, and reading takes one backslash away again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.text import null_to_empty

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
MARKER_SUFFIX_PATTERN = r"(\\*(?:/?turn|says)>)"
TRAINED_ROLE = "assistant"
# The examples of a longer conversation are written by several tasks, this many by each.
EXAMPLES_PER_TASK = 64


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<{MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{MARKER_SUFFIX_PATTERN}", "<$1")


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Turn (conv_id, turn, role, text) into one example per assistant turn, with all turns before it as context.

    Returns (conv_id, n_turns, is_last, text, loss_start, loss_length). Only the final reply is
    trainable: the `loss_length` code points of `text` after the first `loss_start`. With
    `keep_unanswered`, a conversation that ends on another role gets a last example with nothing to train on.

    Turns are ordered by `turn`, nulls last, then by role and text. Repeated rows stay, a null role or
    text is empty, and the rows without a `conv_id` form one conversation. A conversation is gathered
    into one row, which is about as large as its own last example.
    """
    of_short, of_long = build_examples_by_length(turns, keep_unanswered)
    return of_short.union(of_long)


def build_examples_by_length(
    turns: DataFrame, keep_unanswered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the `prefix_examples` of short conversations, still partitioned by `conv_id`, and those of long ones."""
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn").alias("late"), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(in_order.alias("said"))

    def example_size(turn: Column, at: Column) -> Column:
        closes = F.lit(keep_unanswered) & (at + 1 == F.size("said"))
        return F.when((turn["role"] == TRAINED_ROLE) | closes, at + 1)

    rendered = conversations.select(
        "conv_id",
        F.transform("said", _render_turn).alias("turns"),
        F.array_compact(F.transform("said", example_size)).alias("sizes"),
    ).withColumn("last_size", F.array_max("sizes"))
    is_short = F.size("sizes") <= EXAMPLES_PER_TASK
    firsts = F.sequence(F.lit(1), F.size("sizes"), F.lit(EXAMPLES_PER_TASK))
    shares = F.explode(
        F.transform(firsts, lambda first: F.slice("sizes", first, EXAMPLES_PER_TASK))
    )
    split = rendered.filter(~is_short).withColumn("sizes", shares)
    split = split.withColumn(
        "turns", F.slice("turns", 1, F.array_max("sizes"))
    ).repartition("conv_id", "sizes")
    return _explode_examples(rendered.filter(is_short)), _explode_examples(split)


def _explode_examples(rendered: DataFrame) -> DataFrame:
    examples = rendered.withColumn("n_turns", F.explode("sizes"))
    examples = examples.select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == F.col("last_size")).alias("is_last"),
        F.concat_ws("", F.slice("turns", 1, "n_turns")).alias("text"),
        _reply_length(F.col("turns")[F.col("n_turns") - 1]).alias("loss_length"),
    )
    loss_start = F.length("text") - len(CLOSE) - F.col("loss_length")
    return examples.select(
        *examples.columns[:-1], loss_start.alias("loss_start"), "loss_length"
    )


def parse_turns(text: Column) -> Column:
    """Return the turns of a formatted text as an array of (role, text), as they were before formatting."""

    def read(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(OPEN) + 1)), SAYS)
        return F.struct(
            unescape_markers(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), read)


def extract_loss_text() -> Column:
    """Return what lies under an example's loss mask, as it was before formatting."""
    return unescape_markers(
        F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Read examples back, to compare them with their source: one row per conversation.

    `n_turns` and `turns_sha256` (of role, line break, text, line break per turn) come from the last
    example. `loss_chars` and `loss_sha256` cover the trained texts of all examples in order, and
    `formatted_chars` adds up the examples' lengths.
    """
    read = examples.select(
        "conv_id",
        F.struct("n_turns", extract_loss_text().alias("text")).alias("trained"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    listed = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    totals = read.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(listed, ""), 256)).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"]).alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias(
        "loss_sha256"
    )
    return totals.select("conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        escape_markers(turn["role"]),
        F.lit(SAYS),
        escape_markers(turn["text"]),
        F.lit(CLOSE),
    )


def _reply_length(rendered: Column) -> Column:
    header = OPEN + TRAINED_ROLE + SAYS
    return F.when(
        rendered.startswith(header), F.length(rendered) - len(header + CLOSE)
    ).otherwise(0)
