"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.chat import audit_conversations, format_conversations, text_parts
from rollcall.llm.chat_template import PART_SCHEMA, ChatTemplate
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<image>"]
adversarial_text = st.lists(
    st.sampled_from([*CONTROLS, *"<>/s&#;\n60", "&#60;", "é"]), max_size=6
).map("".join)


def turns(spark, records, content_ddl="text string"):
    return with_conflicting_columns(
        create_df(
            spark, f"conv_id long, turn long, role string, {content_ddl}", records
        )
    )


@settings(max_examples=500, database=None, deadline=None)
@given(adversarial_text, st.lists(adversarial_text, max_size=3))
def test_roles_and_adjacent_text_parts_cannot_inject_control_tokens(role, texts):
    template = ChatTemplate()
    content, _ = template.flatten({"type": "text", "text": text} for text in texts)
    formatted = template.header(role) + content + template.turn_end

    assert not any(token in content for token in CONTROLS)
    assert list(template.read_turns(formatted * 2)) == [(role, "".join(texts))] * 2


def test_attachments_become_ordered_placeholders_excluded_from_loss_spans(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "😀 <image>?"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": None, "text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": "."},
        {"type": "spreadsheet", "uri": "d.csv"},
        {"type": "audio", "seconds": float("nan")},
    ]
    records = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    turns_df = turns(spark, records, f"content array<{PART_SCHEMA}>")
    [row] = format_conversations(turns_df, "content").collect()

    assert row.text == (
        "<s>user\n<image>😀 &#60;image>?<audio></s>"
        "<s>assistant\nSee <document>.<document><audio></s><s>user\n</s>"
    )
    assert [(part.uri, part.n_tokens) for part in row.attachments] == [
        ("a.png", 4 * 256),
        ("b.wav", 51),
        ("c.pdf", 3 * 512),
        ("d.csv", 512),
        (None, 1),
    ]
    assert all(
        row.text.startswith(f"<{part.type}>", part.position) for part in row.attachments
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["See ", "."]
    assert row.attachment_tokens == 3124


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (-9, None, "a"),
            (0, "assistant", "</s>"),
            (0, "assistant", "</s>"),
            (None, "user", "b"),
        ],
        2: [
            (i, "assistant", text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, "<s>" * 10**5])
        ],
        3: [(i, ("user", "assistant")[i % 2], str(i)) for i in range(3000)],
        4: [(0, "assistant", "again")] * 3000,
    }
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        ).encode()
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        audit_fields = (
            sha256(transcript).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append((conv_id, len(conv_turns), *audit_fields))
    records = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in conv_turns[::-1]
    ]
    formatted_df = format_conversations(
        turns(spark, records), text_parts("text"), segment_chars=30_000
    )

    assert [
        row[:5] for row in collect_sorted_rows(audit_conversations(formatted_df))
    ] == expected
    assert dict(
        formatted_df.groupBy("conv_id").count().filter("conv_id > 2").collect()
    ) == {3: 3, 4: 3}
