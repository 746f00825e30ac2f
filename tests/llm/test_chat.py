"""Tests for rendering a conversation with each participant as the assistant. Data is synthetic."""

from skyledger.llm import jobs
from skyledger.llm.chat import ChatTemplate, render_per_participant
from skyledger.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.plans import get_physical_plan

BRACKET_TEMPLATE = ChatTemplate("[", "]")


def collect_perspectives(spark, rows, **options):
    turns_df = corpus.with_conflicting_columns(
        corpus.create_corpus_df(spark, "conversations", rows)
    )
    examples = render_per_participant(
        turns_df, template=BRACKET_TEMPLATE, **options
    ).collect()
    return {(row.conv_id, row.part, row.perspective): row for row in examples}


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_one_example_per_participant(spark):
    rows = [(1, 3, "cy", "Bye"), (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi 😀")]
    examples = collect_perspectives(
        spark, rows + [(1, 2, "bo b", "Yo\nall"), (1, 4, "ann", "Ciao")]
    )
    assert examples.keys() == {(1, 0, "ann"), (1, 0, "bo b"), (1, 0, "cy")}
    ann = examples[1, 0, "ann"]
    assert ann.text == (
        "[system\nBe kind]\n[assistant\nHi 😀]\n[user name=bo_b\nYo\nall]\n"
        "[user name=cy\nBye]\n[assistant\nCiao]\n"
    )
    assert ann.turn_mask == [False, True, False, False, True]
    assert get_loss_span_texts(ann) == ["Hi 😀]", "Ciao]"]
    assert get_loss_span_texts(examples[1, 0, "bo b"]) == ["Yo\nall]"]
    assert not ann.has_markers


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "ann", "last"),
        (1, 0, "bo", "tie"),
        (1, 0, "ann", None),
        (1, 1, None, "who"),
    ]
    rows += [(None, 0, "ann", "stray]"), (2, 0, "system", "alone"), (3, 0, None, None)]
    examples = collect_perspectives(spark, rows * 2)
    assert examples.keys() == {(1, 0, "ann"), (1, 0, "bo"), (None, 0, "ann")}
    assert examples[1, 0, "ann"].text == (
        "[assistant\n]\n[user name=bo\ntie]\n[user name=unknown\nwho]\n[assistant\nlast]\n"
    )
    assert examples[None, 0, "ann"].has_markers
    assert collect_perspectives(spark, []) == {}


def test_splits_long_conversation_at_turn_boundaries_without_data_loss(
    spark, many_tasks
):
    rows = [
        (None, n, f"p{n % 3}", f"turn {n}" if n != 7 else "x" * 100_000)
        for n in range(5000)
    ]
    examples = collect_perspectives(
        spark, [*rows, *rows[:50], (2, 0, "ann", "short")], part_bytes=4096
    )
    assert get_loss_span_texts(examples.pop((2, 0, "ann"))) == ["short]"]
    assert max(len(row.turn_mask) for row in examples.values()) < 600
    for name in ("p0", "p1", "p2"):
        parts = sorted(
            row[1:] + (row,) for row in examples.values() if row.perspective == name
        )
        span_texts = [text for *_, row in parts for text in get_loss_span_texts(row)]
        assert span_texts == [
            f"{text}]" for _, _, speaker, text in rows if speaker == name
        ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    speakers = ["system", "ann", "bo", None, "bo", "system"]
    rows = [
        (conv_id, n, name, f"turn {n}")
        for conv_id in (1, None)
        for n, name in enumerate(speakers)
    ]
    rows += [(2, n, "system", "nobody here") for n in range(3)]
    unsplit = collect_perspectives(spark, rows)
    split = collect_perspectives(spark, rows, part_bytes=6)
    assert split.keys() == {
        (conv_id, part, name) for conv_id, _, name in unsplit for part in range(6)
    }
    for (conv_id, _, name), row in unsplit.items():
        parts = [split[conv_id, part, name] for part in range(6)]
        assert "".join(part.text for part in parts) == row.text
        assert [flag for part in parts for flag in part.turn_mask] == row.turn_mask
        assert [
            text for part in parts for text in get_loss_span_texts(part)
        ] == get_loss_span_texts(row)


def test_preserves_system_turn_after_full_part(spark):
    rows = [(1, n, "ann", "hi") for n in range(1024)] + [(1, 1024, "system", "Closed")]
    examples = collect_perspectives(spark, rows)
    assert examples.keys() == {(1, 0, "ann"), (1, 1, "ann")}
    assert (examples[1, 1, "ann"].text, examples[1, 1, "ann"].loss_spans) == (
        "[system\nClosed]\n",
        [],
    )


def test_job_emits_one_loss_span_per_non_system_turn(spark, sample_dir):
    result = jobs.rotate_conversations(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    turns = read_corpus_table(spark, sample_dir, "conversations")
    turns = turns.filter("role != 'system'").collect()
    actual = [
        (row.conv_id, row.perspective, text)
        for row in result.collect()
        for text in get_loss_span_texts(row)
    ]
    assert sorted(actual) == sorted(
        (t.conv_id, t.role, t.text + ChatTemplate.end) for t in turns
    )
