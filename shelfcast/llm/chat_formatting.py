"""Format logged conversations for training, dropping those that are prefixes of longer ones.

A chat service often logs the whole conversation again after every turn. Training on all those
snapshots would repeat the early turns many times. To deduplicate them, every prefix gets a rolling
hash, and a conversation is dropped if its final hash matches a proper prefix of another one.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import materialize_and_cleanup
from shelfcast.operators.ordering import with_row_number, with_running_totals
from shelfcast.sources.scratch import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
# The 128-bit rolling hash is stored as four sums of 32-bit terms, which cannot overflow a long.
_HASH_COLUMNS = ("hash_0", "hash_1", "hash_2", "hash_3")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between role and text, and after the text."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    # Roles whose turns are training targets.
    trained_roles: tuple[str, ...] = ("assistant",)


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    """Normalize roles, fill null roles and texts, and add a digest of role and text."""
    role = F.nullif(F.lower(F.trim("role")), F.lit(""))
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce(role, F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    return turns.withColumn("digest", F.substring(F.sha2(content, 256), 1, 32))


def _number_distinct_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add each one's 1-based ``position`` within its conversation."""
    return with_row_number(
        materialize(turns.distinct()), ["turn", "digest"], ["conv_id"]
    )


def _part_of_position(turns_per_part: int) -> Column:
    return F.floor((F.col("position") - 1) / turns_per_part).alias("part")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute the conversation's prefix hash at each turn, and flag the final turn.

    Each turn adds a hash of its position and content. Running sums can be computed across
    partitions, so even a skewed conversation with a third of all turns stays distributed.
    """
    numbered = _number_distinct_turns(turns.select("conv_id", "turn", "digest"))
    turn_hash = F.sha2(F.concat_ws(":", "position", "digest"), 256)
    hash_parts = [
        F.conv(F.substring(turn_hash, 8 * index + 1, 8), 16, 10)
        .cast("long")
        .alias(name)
        for index, name in enumerate(_HASH_COLUMNS)
    ]
    terms = numbered.select("conv_id", "position", F.lit(1).alias("turns"), *hash_parts)
    cumulative = with_running_totals(
        terms, ["position"], ["turns", *_HASH_COLUMNS], ["conv_id"]
    )
    return cumulative.select(
        "conv_id",
        "position",
        *[F.col(f"running_{name}").alias(name) for name in _HASH_COLUMNS],
        (F.col("position") == F.col("total_turns")).alias("is_whole"),
    )


def _find_maximal_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """List the parts of non-prefix conversations, keeping the smallest id among duplicates."""
    prefixes = materialize(_compute_prefix_hashes(turns))
    full_hashes = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = (
        prefixes.filter(~F.col("is_whole")).select(*_HASH_COLUMNS).distinct()
    )
    maximal = full_hashes.join(
        proper_prefixes, list(_HASH_COLUMNS), "left_anti"
    ).select("conv_id", "n_copies")
    part_starts = prefixes.filter((F.col("position") - 1) % turns_per_part == 0)
    return part_starts.select("conv_id", _part_of_position(turns_per_part)).join(
        maximal, "conv_id"
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``, shuffling only the texts of long conversations to compute it."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    short_convs = turns.join(long_conv_ids, "conv_id", "left_anti").withColumn(
        "part", F.lit(0)
    )
    numbered = _number_distinct_turns(turns.join(long_conv_ids, "conv_id", "left_semi"))
    return short_convs.unionByName(
        numbered.select(*turns.columns, _part_of_position(turns_per_part))
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn's ``head`` and ``body``, with its ``is_trained`` and ``has_marker`` flags."""
    role = turn["role"]
    text = turn["text"]
    has_marker = F.lit(False)
    for marker in filter(
        None, [template.turn_start.strip(), template.turn_end.strip()]
    ):
        has_marker |= role.contains(marker) | text.contains(marker)
    return F.struct(
        F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
            "head"
        ),
        F.concat(text, F.lit(template.turn_end)).alias("body"),
        role.isin(*template.trained_roles).alias("is_trained"),
        has_marker.alias("has_marker"),
    )


def _training_spans(turns: Column) -> Column:
    """Return the character spans of the trained turns' texts, including their end markers."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], appended).otherwise(acc["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("length"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render a chat log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations that are a proper prefix of another are dropped. Returns ``conv_id``, ``part``,
    ``n_turns``, ``n_copies`` (the number of identical conversations; the smallest id is kept),
    ``text``, ``trained_spans`` (0-based, end-exclusive character ranges) and ``has_markers`` (a
    turn contains one of the template's markers, and could inject a fake turn).
    A row holds at most ``turns_per_part`` turns. A conversation is normally one row, part 0, but a
    very long one is split into several parts to avoid overloading one task. Turn numbers are used
    only for ordering: they may be timestamps, or all the same.

    Roles are trimmed and lower-cased; null or blank roles become ``unknown``. Null text is treated
    as empty, and long text is not truncated. Duplicate rows count once. Distinct rows with the same
    turn number are all kept, ordered by digest, and null numbers sort first. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns = _normalize_turns(conversations)
    maximal = materialize_and_cleanup(
        turns.sparkSession, lambda: _find_maximal_parts(turns, turns_per_part)
    )
    # Aggregate before the join so that heavily repeated rows are deduplicated map-side.
    collected = F.collect_set(F.struct("turn", "digest", "role", "text")).alias("turns")
    rendered = F.transform(
        F.sort_array("turns"), lambda turn: _render_turn(turn, template)
    )
    part_keys = ["conv_id", "part"]
    all_parts = _with_parts(turns, turns_per_part).groupBy(*part_keys).agg(collected)
    parts = all_parts.join(maximal, part_keys).withColumn("turns", rendered)
    turn_texts = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(turn_texts, "").alias("text"),
        _training_spans(F.col("turns")).alias("trained_spans"),
        F.array_max("turns.has_marker").alias("has_markers"),
    )
