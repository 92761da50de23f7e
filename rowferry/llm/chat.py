"""Convert chat logs to training text, deduplicating snapshots that repeat earlier turns.

A service that logs every request stores a conversation of n turns about n/2 times, each snapshot a
prefix of the next. Each turn is hashed with its position, and the running sum of these 96-bit
hashes is a rolling hash of the conversation prefix. Anti-joining full conversations against all
proper prefixes leaves the maximal ones. Only hashes are shuffled until those are rendered.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a
null ``conv_id`` form one conversation. A null role becomes ``unknown`` and null text becomes empty.
Turns are ordered by turn number, nulls first, with ties broken by content hash; duplicate rows
count once. Conversations are compared by the role and full text of each turn, not by turn number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import prefix_sums
from rowferry.llm.totals import with_exclusive_running_sum
from rowferry.scratch import materialize

_TURNS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render a turn. Defaults to ChatML.

    Attributes:
        before_role, after_role, after_text: the delimiters around a turn's role and text.
        markers: special tokens reserved for the template. Inside a role or text, they are escaped
            with a space after their first character, so that a message cannot inject a turn.
        trained_roles: the roles whose turns count towards the training loss.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, content: Column) -> Column:
        """Escape every marker in a role or text."""
        patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        has_marker = F.exists(
            F.lit(list(self.markers)), lambda marker: F.contains(content, marker)
        )
        escaped = F.regexp_replace(content, "|".join(patterns), " ")
        return F.when(has_marker, escaped).otherwise(content)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = _TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of a longer one.

    Among exact duplicates the smallest ``conv_id`` is kept, nulls last, and ``n_copies`` is the
    size of the duplicate group. ``text`` is the rendered conversation. ``loss_spans`` holds the
    ``start`` and exclusive ``end``, in code points, of each trained turn's text and closing marker.

    A conversation is normally one row, with ``part`` 0 and its ``n_turns``. If its turn numbers
    reach ``turns_per_part``, it is split into further parts, to be concatenated in order, so that
    no task has to hold an unbounded conversation. See the module docstring for how nulls and
    duplicate rows are handled.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    # Wrap the join key in a struct: unlike plain columns, struct fields are compared null-safely.
    normalized_df = turns.select(
        F.struct("conv_id").alias("chat"),
        F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        "turn",
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    turn = F.struct("turn", "digest", "role", "text")
    parts_df = normalized_df.groupBy("chat", "part").agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )
    deduped_df = parts_df.join(
        _select_maximal_parts(_hash_turns(normalized_df)), ["chat", "part"]
    )
    return _render_parts(deduped_df, template)


def _hash_turns(normalized_df: DataFrame) -> DataFrame:
    """Return one narrow row per distinct turn: its position (``place``) and positional ``hash``."""

    def digest_to_long(start_digit: int) -> Column:
        return F.conv(F.substring("digest", start_digit, 15), 16, 10).cast("long")

    def hash_with_position(column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64("place", column), 16).cast(
            "decimal(15,0)"
        )

    digests_df = normalized_df.select(
        "chat",
        "part",
        "turn",
        digest_to_long(1).alias("high"),
        digest_to_long(16).alias("low"),
    )
    distinct_df = materialize(digests_df.distinct()).withColumn("one", F.lit(1))
    indexed_df = with_exclusive_running_sum(
        distinct_df,
        "place",
        value="one",
        key="chat",
        part="part",
        order=["turn", "high", "low"],
    )
    turn_hash = (
        hash_with_position("high") * (1 << 48) + hash_with_position("low")
    ).cast("decimal(38,0)")
    return materialize(
        indexed_df.select("chat", "part", "place", turn_hash.alias("hash"))
    )


def _select_maximal_parts(hashed_df: DataFrame) -> DataFrame:
    prefix_hashes = with_exclusive_running_sum(
        hashed_df, "prefix", value="hash", key="chat", part="part", order=["place"]
    )
    # Deduplicate so that each task shuffles a prefix once, however many conversations share it.
    proper_prefixes = prefix_hashes.where("place > 0").select("prefix").distinct()
    chat_hashes = hashed_df.groupBy("chat").agg(F.sum("hash").alias("prefix"))
    distinct_chats = chat_hashes.groupBy("prefix").agg(
        F.struct(F.min("chat.conv_id").alias("conv_id")).alias("chat"),
        F.count("*").alias("n_copies"),
    )
    maximal_chats = distinct_chats.join(proper_prefixes, "prefix", "anti")
    return hashed_df.select("chat", "part").distinct().join(maximal_chats, "chat")


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        text = template.escape(turn["text"])
        return F.struct(
            F.concat(
                F.lit(template.before_role), role, F.lit(template.after_role)
            ).alias("head"),
            F.concat(text, F.lit(template.after_text)).alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def turn_text(turn: Column) -> Column:
        return F.concat(turn["head"], turn["body"])

    def loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["body"])
        return F.when(turn["trained"], F.struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_sums(
        F.transform("turns", lambda turn: F.length(turn_text(turn)))
    )
    return parts_df.withColumn("turns", F.transform("turns", render_turn)).select(
        "chat.conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", turn_text), "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, loss_span)).alias(
            "loss_spans"
        ),
    )
