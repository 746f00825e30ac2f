"""Render multi-party conversations with a chat template, once per participant.

Each participant yields one training example. In it, their own turns take the assistant role and
count towards the loss, and every other participant is a named user.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import Lookup, join_lookup
from skyledger.operators.ranking import with_row_position

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Maximum number of turns in a part, however short the turns are.
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. A turn renders as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 21,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The
    speaker "system" keeps the system role and is not a participant. The output columns are:

    - ``conv_id``, ``part`` and ``perspective``, the participant rendered as the assistant;
    - ``text``, the rendered conversation;
    - ``turn_mask``, whether each turn is an assistant turn;
    - ``loss_spans``, zero-based, half-open code point ranges (``start``, ``end``) to train on,
      covering the text and end marker of each assistant turn;
    - ``has_markers``, whether any text or name contains a marker, which could inject a fake turn.

    A conversation larger than ``part_bytes`` is split at turn boundaries into parts, with numbers
    increasing from 0. Each turn counts as at least 1/1,024 of ``part_bytes``, so a part has at most
    1,024 turns. Every part is rendered for every participant in the conversation, with no loss
    spans for those who have no turns in it. A participant's parts therefore concatenate to the full
    conversation: no turn is truncated, dropped or duplicated, and a leading system turn appears
    only in the first part.

    Turns are ordered by number (nulls last), then speaker and text. Rows are deduplicated. Null
    text is treated as empty, and a null speaker is rendered as the user "unknown", who is not a
    participant. Rows with a null ``conv_id`` form one conversation. A conversation with no
    participants produces no output.
    """
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("is_unnumbered"),
            "turn",
            F.col(speaker_col).cast("string").alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    rendered = _expand_long_conversations(keyed_turns, part_bytes).withColumn(
        "turns", F.transform("turns", lambda turn: _render_turn(turn, template))
    )
    return rendered.select(
        "conversation.conv_id",
        "part",
        "perspective",
        F.array_join("turns.text", "").alias("text"),
        F.col("turns.is_assistant").alias("turn_mask"),
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
        F.array_contains("turns.has_markers", True).alias("has_markers"),
    )


def _expand_long_conversations(keyed_turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return the ``turns`` of each ``part``, with one row per ``perspective`` in its conversation.

    Only oversized conversations need a sort to assign parts and a join to their participants.
    """
    min_weight = -(-part_bytes // TURNS_PER_PART)
    weighted_turns = keyed_turns.withColumn(
        "weight", F.greatest(F.octet_length("turn.text"), F.lit(min_weight))
    )
    sizes = weighted_turns.groupBy("conversation").agg(F.sum("weight").alias("size"))
    oversized = Lookup(
        sizes.filter(F.col("size") > part_bytes).drop("size"), ["conversation"]
    )
    if oversized.rows.isEmpty():
        return _expand_short_conversations(keyed_turns)
    oversized_turns = oversized.join(weighted_turns, "left_semi")
    with_offsets = with_row_position(
        oversized_turns.distinct(), ["conversation"], ["turn"], copies="weight"
    )
    parts = _collect_turns(
        with_offsets.withColumn("part", F.expr(f"int(rows_before div {part_bytes})"))
    )
    speakers = oversized_turns.select(
        "conversation", F.col("turn.speaker").alias("perspective")
    )
    participants = speakers.filter(F.col("perspective") != SYSTEM).distinct()
    expanded_parts = join_lookup(parts, participants, ["conversation"], "inner")
    return _expand_short_conversations(
        oversized.join(keyed_turns, "left_anti")
    ).unionByName(expanded_parts)


def _expand_short_conversations(keyed_turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single part and explode it into one row per participant."""
    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda name: name != SYSTEM
    )
    conversations = _collect_turns(keyed_turns.withColumn("part", F.lit(0)))
    return conversations.withColumn("perspective", F.explode(participants))


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set("turn"))
    return turns.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker.eqNullSafe(F.col("perspective"))
    name = F.regexp_replace(
        F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    content = F.concat(role, F.lit("\n"), turn.text)
    return F.struct(
        F.concat(F.lit(template.start), content, F.lit(f"{template.end}\n")).alias(
            "text"
        ),
        is_assistant.alias("is_assistant"),
        (F.length(turn.text) + len(template.end)).alias("loss_length"),
        (content.contains(template.start) | content.contains(template.end)).alias(
            "has_markers"
        ),
    )


def _compute_loss_spans(turns: Column) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc.length + F.length(turn.text)
        end = length - 1
        span = F.struct((end - turn.loss_length).alias("start"), end.alias("end"))
        spans = F.when(turn.is_assistant, F.array_append(acc.spans, span))
        return make_state(length, spans.otherwise(acc.spans))

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(turns, initial_state, add_turn).spans
