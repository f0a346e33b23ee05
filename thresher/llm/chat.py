"""Convert chat logs to training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request stores a conversation once per reply. A rolling hash over the
turns fingerprints every prefix, and an anti-join drops the conversations whose full fingerprint matches a proper prefix
of another. Only fingerprints are shuffled until the remaining conversations are rendered.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns are ignored.
A null role is treated as ``unknown`` and a null text as empty. Duplicate rows count once. Turns are ordered by turn
number, nulls first, with ties broken by content hash; turn numbers are not part of the fingerprint. Rows with a null
``conv_id`` form one conversation. Empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thresher.llm.documents import digest, text_or_empty
from thresher.sources.storage import scratch_tables, stored

# Conversations are split into parts of this many turn numbers, so a very long one never has to fit in a single task.
TURNS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role + role + before_text + text + after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"


def render_maximal_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the :func:`maximal_conversations` as ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``text``.

    Each conversation produces a single row with part 0, unless its turn numbers reach ``turns_per_part``. In that case,
    concatenate its rows in ``part`` order to get the full text.
    """
    maximal = stored(maximal_conversations(turns, turns_per_part))
    retained_turns = _prepare_turns(turns, turns_per_part).join(
        maximal.select(_conversation_key(), "n_turns", "n_copies"), "chat"
    )
    before_role, before_text, after_text = map(
        F.lit, (template.before_role, template.before_text, template.after_text)
    )
    rendered = F.concat(before_role, "role", before_text, "text", after_text).alias(
        "rendered"
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", F.hex("message"), rendered))
    )
    # Group by the id rather than the join key to force a new shuffle that spreads the parts across tasks.
    parts = retained_turns.groupBy(
        F.col("chat.conv_id").alias("conv_id"), "part", "n_turns", "n_copies"
    )
    return parts.agg(F.array_join(sorted_turns["rendered"], "").alias("text"))


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated to the lowest id (nulls last), and ``n_copies`` counts all of them.
    """
    prefixes = prefix_fingerprints(turns, turns_per_part)
    fingerprint_cols = ["n_turns", "high", "low"]
    by_fingerprint = prefixes.filter("is_whole").groupBy(*fingerprint_cols)
    deduplicated = by_fingerprint.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("NOT is_whole").select(*fingerprint_cols).distinct()
    )
    return deduplicated.join(proper_prefixes, fingerprint_cols, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def prefix_fingerprints(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns``, ``is_whole`` and a 128-bit fingerprint (``high``, ``low``) for every prefix.

    The fingerprint is a rolling hash: the previous prefix's fingerprint XOR a hash of the new turn and its position.
    """
    with scratch_tables() as store:
        messages = (
            _prepare_turns(turns, turns_per_part)
            .select("chat", "part", "turn", "message")
            .distinct()
        )
        numbered = _with_running_totals(
            messages.withColumn("position", F.lit(1)),
            ["position"],
            F.sum,
            lambda a, b: a + b,
        )
        hashed = store(numbered).withColumns(
            {
                name: F.xxhash64(F.lit(name), "position", "message")
                for name in ("high", "low")
            }
        )
        fingerprints = _with_running_totals(
            hashed, ["high", "low"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)
        )
        is_whole = (F.col("position") == F.col("position_total")).alias("is_whole")
        return stored(
            fingerprints.select(
                "chat.conv_id",
                F.col("position").alias("n_turns"),
                is_whole,
                "high",
                "low",
            )
        )


def _prepare_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    turn_number = F.col("turn").cast("bigint")
    return turns.select(
        _conversation_key(),
        F.coalesce(
            F.call_function("div", turn_number, F.lit(turns_per_part)), F.lit(0)
        ).alias("part"),
        turn_number.alias("turn"),
        digest(F.concat_ws(":", F.length(role), role, text_or_empty())).alias(
            "message"
        ),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return F.struct(F.col("conv_id").alias("conv_id")).alias("chat")


def _with_running_totals(
    turns: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each of ``columns`` with its running total per conversation, and add a ``{name}_total`` column for it.

    The turn-level window is partitioned by part, so the conversation-level window only sees one row per part.
    """
    chat_window = Window.partitionBy("chat").orderBy("part")
    preceding_parts = chat_window.rowsBetween(Window.unboundedPreceding, -1)
    all_parts = chat_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_part = (
        Window.partitionBy("chat", "part")
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    part_totals = turns.groupBy("chat", "part").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    part_offsets = part_totals.select(
        "chat",
        "part",
        *(
            F.coalesce(agg_func(name).over(preceding_parts), F.lit(0)).alias(
                f"{name}_carried"
            )
            for name in columns
        ),
        *(agg_func(name).over(all_parts).alias(f"{name}_total") for name in columns),
    )
    running_totals = {
        name: combine(agg_func(name).over(within_part), F.col(f"{name}_carried"))
        for name in columns
    }
    return (
        turns.join(part_offsets, ["chat", "part"])
        .withColumns(running_totals)
        .drop(*(f"{name}_carried" for name in columns))
    )
