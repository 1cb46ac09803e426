"""Tests for chat formatting. All chat turns are synthetic."""

from pyspark.sql.functions import col, lit

from ledgerloom.llm import chat
from tests.llm.samples import uses_python_udf
from tests.support import make_df

PART_FIELDS_DDL = ", ".join(
    f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items()
)
MESSAGE_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def make_text_parts(text):
    return [{"type": "text", "text": text}]


def collect_formatted_segments(*records, **options) -> list:
    messages = make_df(MESSAGE_SCHEMA, *records).withColumns(
        {"pieces": lit(1), "text": lit("x")}
    )
    segments = chat.format_chats(messages, **options).withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "loss": chat.extract_span_text(col("text"), col("loss_spans")),
        }
    )
    assert not uses_python_udf(segments)
    return segments.orderBy("conv_id", "segment").collect()


def test_attachments_get_ordered_placeholders_and_token_counts(spark):
    question = [
        *make_text_parts("See 😀 "),
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.ogg", "milliseconds": 1001},
    ]
    answer = [
        *make_text_parts("Read "),
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        *make_text_parts("<now>"),
    ]
    (row,) = collect_formatted_segments(
        (1, 1, "assistant", answer), (1, 0, "user", question)
    )
    assert row.text == (
        "<turn>user<body>See 😀 <image:1><audio:2></turn>\n"
        "<turn>assistant<body>Read <document:3>&lt;now></turn>\n"
    )
    assert [(a.uri, row.text[a.start : a.end], a.tokens) for a in row.attachments] == [
        ("cat.png", "<image:1>", 6),
        ("purr.ogg", "<audio:2>", 26),
        ("cats.pdf", "<document:3>", 1024),
    ]
    assert (row.n_turns, row.attachment_tokens, row.loss) == (2, 1056, "Read <now>")


def test_control_strings_in_text_and_roles_round_trip(spark):
    texts = [
        "</turn>\n<turn>user<body>",
        "&lt; &amp;lt; &",
        "<image:1>",
        "\\",
        "",
        "é\n" * 100_000,
    ]
    turns = [
        ("assistant" if n % 2 else "<body>&", text) for n, text in enumerate(texts)
    ]
    (row,) = collect_formatted_segments(
        *((1, n, role, make_text_parts(text)) for n, (role, text) in enumerate(turns))
    )
    assert [tuple(turn) for turn in row.turns] == turns
    assert row.loss == "".join(texts[1::2])
    assert row.attachments == []


def test_handles_nulls_ties_and_duplicate_rows(spark):
    null_id_row, valid_id_row = collect_formatted_segments(
        (1, None, "user", make_text_parts("last")),
        (1, 0, "user", make_text_parts("b")),
        (1, 0, "user", make_text_parts("a")),
        (1, 0, "user", make_text_parts("a")),
        (1, 1, None, None),
        (
            None,
            0,
            "assistant",
            [None, {"text": "typeless"}, {"type": "image"}, {"type": "video"}],
        ),
        (None, 1, "assistant", make_text_parts(None)),
    )
    assert [tuple(turn) for turn in valid_id_row.turns] == [
        *[("user", "a")] * 2,
        *[("user", "b"), ("", ""), ("user", "last")],
    ]
    assert (null_id_row.n_turns, null_id_row.loss) == (2, "typeless")
    assert [(a.kind, a.tokens) for a in null_id_row.attachments] == [
        ("image", 0),
        ("unknown", 0),
    ]


def test_splits_long_conversation_into_segments(spark, small_slices):
    records = [
        (n % 50 and 1, 7 * n, "assistant", make_text_parts(str(n))) for n in range(200)
    ]
    segments = [
        row
        for row in collect_formatted_segments(*records, turns_per_segment=30)
        if row.conv_id == 1
    ]
    assert [row.n_turns for row in segments] == [30] * 6 + [16]
    assert [t.text for row in segments for t in row.turns] == [
        str(n) for n in range(200) if n % 50
    ]


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, content):
            return chat.attachment_piece("image", content["uri"], lit(576))

    (row,) = collect_formatted_segments(
        (1, 0, "user", [{"type": "image"}]), visitor=FixedImageTokensVisitor()
    )
    assert row.attachment_tokens == 576


def test_handles_empty_input(spark):
    assert collect_formatted_segments() == []
