"""Convert conversation logs into training text, dropping earlier snapshots of each conversation.

Many logs store a new copy of a conversation after every reply. To deduplicate them, each turn gets
a rolling prefix hash, and an anti-join keeps the conversations whose final hash does not match a
proper prefix of another. Only those are rendered. Uses built-in DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.ordered import (
    KeyOrder,
    RunningAggregate,
    lead_struct,
    lag_struct,
    running_sum,
)
from weirhouse.sources.scratch import materialize

# Tie-breaking order for turns with the same turn number.
ROLE_ORDER = ["system", "user", "assistant"]
UNKNOWN_ROLE = "unknown"
PREFIX_KEY = ("position", "low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has one row per ``conv_id``
    and ``part``; part ``n`` starts at turn offset ``n * part_turns``, so a very long conversation
    never has to fit in one row. Each row has ``n_turns``, the rendered ``text`` and ``trained_spans``:
    the code point ranges of the trained role's texts, including their closing delimiters.

    Conversations are compared by their sequence of roles and texts, not by turn numbers, and among
    duplicates the smallest id is kept. Text is never truncated or modified. Null text is treated as
    empty and a null role as "unknown". Null turn numbers sort first; ties are broken by role, then
    by a digest of the text. Duplicate rows count once, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    order, numbered = _number_turns(turns)
    numbered = numbered.withColumn("part", F.expr(f"(position - 1) div {part_turns}"))
    hashed = order.scan(
        numbered,
        low=_rolling_hash(0),
        high=_rolling_hash(1),
        after=lead_struct("position"),
    )
    prefixes = materialize(
        hashed.select("conv_id", "part", *PREFIX_KEY, F.isnull("after").alias("last")),
        "prefixes",
    )
    distinct_convs = (
        prefixes.filter("last")
        .groupBy(*PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    maximal_convs = distinct_convs.join(
        prefixes.filter("NOT last").select(*PREFIX_KEY).distinct(),
        list(PREFIX_KEY),
        "anti",
    )
    if order.cuts is None:
        # With no hot keys, reuse the partitioning from turn numbering to avoid shuffling the text again.
        return _render_turns(numbered.join(maximal_convs, "conv_id", "semi"), template)
    parts = maximal_convs.select(
        "conv_id",
        F.expr(f"explode(sequence(0, (position - 1) div {part_turns})) AS part"),
    )
    return _render_turns(numbered.join(parts, ["conv_id", "part"], "semi"), template)


def _number_turns(turns: DataFrame) -> tuple[KeyOrder, DataFrame]:
    """Return the ordering that splits long conversations and the distinct turns with a 1-based ``position``."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    normalized = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.array_position(F.array_append(F.lit(ROLE_ORDER), role), role).alias(
            "role_rank"
        ),
        F.md5(F.concat(F.md5(role), text)).alias("digest"),
    )
    order = KeyOrder.sliced(normalized, ["conv_id"], ["turn", "role_rank", "digest"])
    is_new = ~F.col("before").eqNullSafe(F.struct("turn", "digest"))
    with_previous = order.scan(normalized, before=lag_struct("turn", "digest"))
    return order, order.scan(
        with_previous, position=running_sum(is_new.cast("long"))
    ).filter(is_new)


def _rolling_hash(seed: int) -> RunningAggregate:
    """Build a 64-bit prefix hash: the running XOR of each turn's hash, keyed by its position."""
    turn_hash = F.xxhash64(F.lit(seed), "position", "digest")

    def combine(local_hash: Column, carry_hash: Column) -> Column:
        return local_hash.bitwiseXOR(F.coalesce(carry_hash, F.lit(0)))

    return RunningAggregate(
        F.bit_xor(turn_hash).over, lambda _: F.bit_xor(turn_hash), F.bit_xor, combine
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn = F.struct(
        "position",
        F.concat(F.lit(template.before_role), "role", F.lit(template.after_role)).alias(
            "head"
        ),
        F.concat("text", F.lit(template.after_text)).alias("body"),
        (F.col("role") == template.trained_role).alias("trained"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        end = start + F.length(turn.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_state = F.expr(
        "named_struct('end', 0L, 'spans', cast(array() AS array<struct<start long, end long>>))"
    )
    grouped = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return grouped.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: F.concat(turn.head, turn.body)), ""
        ).alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    )
