"""Format conversations with typed content parts as training text, using only Spark SQL.

Each turn is rendered as `<turn>role<body>content</turn>` followed by a newline. Text parts are
inlined in the content, and every other part becomes a numbered placeholder such as `<image:1>`.
All control strings begin with `<`. In roles and texts, `&` and `<` are escaped as `&amp;` and
`&lt;`, so they cannot contain control strings and can be parsed back losslessly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    greatest,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from ledgerloom.operators.ordering import Ordering, nulls_last

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}
TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_PLACEHOLDER = "<[a-z]+:[0-9]+>"


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` default to null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape `&` and `<` so that `text` contains no control strings."""
    for raw, escaped in _ESCAPES:
        text = replace(text, lit(raw), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by `escape`."""
    for raw, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to a text piece or an attachment with its expanded token count.

    Override a `visit_` method for models that count tokens differently. Null or negative
    dimensions, durations and page counts are treated as zero.
    """

    patch_pixels: int = 28
    milliseconds_per_token: int = 40
    tokens_per_page: int = 512

    def visit(self, content: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        part_type = coalesce(content["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(content))
            .when(part_type == "image", self.visit_image(content))
            .when(part_type == "audio", self.visit_audio(content))
            .when(part_type == "document", self.visit_document(content))
            .otherwise(self.visit_unknown(content))
        )

    def visit_text(self, content: Column) -> Column:
        return text_piece(escape(coalesce(content["text"], lit(""))))

    def visit_image(self, content: Column) -> Column:
        grid_width = ceil(_to_non_negative_long(content["width"]) / self.patch_pixels)
        grid_height = ceil(_to_non_negative_long(content["height"]) / self.patch_pixels)
        return attachment_piece("image", content["uri"], grid_width * grid_height)

    def visit_audio(self, content: Column) -> Column:
        n_frames = ceil(
            _to_non_negative_long(content["milliseconds"]) / self.milliseconds_per_token
        )
        return attachment_piece("audio", content["uri"], n_frames)

    def visit_document(self, content: Column) -> Column:
        n_tokens = _to_non_negative_long(content["pages"]) * self.tokens_per_page
        return attachment_piece("document", content["uri"], n_tokens)

    def visit_unknown(self, content: Column) -> Column:
        return attachment_piece("unknown", content["uri"], lit(0))


def text_piece(text: Column) -> Column:
    """Build the visitor result for text that is already escaped."""
    return _make_piece(text, lit(None), lit(None), lit(0))


def attachment_piece(kind: str, uri: Column, n_tokens: Column) -> Column:
    """Build the visitor result for a part that is rendered as a placeholder."""
    return _make_piece(lit(None), lit(kind), uri, n_tokens)


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 128,
) -> DataFrame:
    """Format `conv_id, turn, role, parts` rows as training text. `parts` is an array of `part`s.

    Returns `conv_id, segment, n_turns, text, loss_spans, attachments, attachment_tokens`. Long
    conversations are split into segments, numbered from 0, so no task collects more than
    `turns_per_segment` turns into one output row. Concatenating the segment texts gives the full
    conversation. `loss_spans` holds the `start, end` of each text part from a role in `loss_roles`.
    `attachments` holds `number, kind, uri, start, end, tokens` for each placeholder. Offsets are
    zero-based code point positions within the segment, with an exclusive end.

    Turns are ordered by `turn` (nulls last), then by role and content. Duplicate rows produce
    duplicate turns. A null role, text or parts array is treated as empty, and rows with a null
    `conv_id` form one conversation. Texts are never truncated. Other columns are ignored, and empty
    input produces an empty result.
    """
    turns_df = messages.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(transform("parts", lambda p: visitor.visit(p)), array()).alias(
            "pieces"
        ),
    )
    sort_keys = [*nulls_last("turn"), "role", "pieces"]
    numbered_df = Ordering.fit(
        turns_df, sort_keys, "conv_id", min_slice_rows=10_000
    ).number(turns_df, "place")

    def build_markup(text: Column) -> Column:
        return array(text_piece(text).withField("loss", lit(False)))

    is_loss_role = col("role").isin(list(loss_roles))
    turn_pieces = concat(
        build_markup(concat(lit(TURN_START), escape(col("role")), lit(BODY_START))),
        transform(
            "pieces", lambda p: p.withField("loss", is_loss_role & p["kind"].isNull())
        ),
        build_markup(lit(TURN_END)),
    )
    sorted_turns = sort_array(
        collect_list(struct("place", turn_pieces.alias("pieces")))
    )
    segments_df = numbered_df.groupBy(
        "conv_id", expr(f"(place - 1) DIV {turns_per_segment} AS segment")
    ).agg(count("*").alias("n_turns"), flatten(sorted_turns["pieces"]).alias("pieces"))
    return _assemble_pieces(segments_df)


def parse_turns(text: Column) -> Column:
    """Parse formatted `text` into an unescaped `role, text` per turn, dropping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, BODY_START, 1), lit(len(TURN_START) + 1))
        body = regexp_replace(substring_index(turn, BODY_START, -1), _PLACEHOLDER, "")
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_span_text(text: Column, spans: Column) -> Column:
    """Concatenate and unescape the substrings of formatted `text` covered by `spans`."""
    substrings = transform(
        spans, lambda s: substr(text, s["start"] + 1, s["end"] - s["start"])
    )
    return unescape(array_join(substrings, ""))


def _assemble_pieces(segments_df: DataFrame) -> DataFrame:
    """Number the placeholders, concatenate `pieces`, and compute loss spans and attachments."""
    numbers_sql = _running_totals_sql("int(piece.kind IS NOT NULL)")
    rendered_sql = f"""zip_with(pieces, {numbers_sql}, (piece, number) -> struct(
        coalesce(piece.text, concat('<', piece.kind, ':', number, '>')) AS text,
        number AS number, piece.kind AS kind, piece.uri AS uri, piece.tokens AS tokens,
        piece.loss AS loss))"""
    offsets_sql = f"""zip_with(pieces, {_running_totals_sql("length(piece.text)")}, (piece, stop) ->
        struct(piece AS piece, stop - length(piece.text) AS start, stop AS end))"""
    return (
        segments_df.withColumn("pieces", expr(rendered_sql))
        .withColumn("placed", expr(offsets_sql))
        .selectExpr(
            "conv_id",
            "segment",
            "n_turns",
            "array_join(pieces.text, '') AS text",
            """transform(filter(placed, p -> p.piece.loss),
                p -> struct(p.start AS start, p.end AS end)) AS loss_spans""",
            """transform(filter(placed, p -> p.piece.kind IS NOT NULL),
                p -> struct(p.piece.number AS number, p.piece.kind AS kind, p.piece.uri AS uri,
                    p.start AS start, p.end AS end, p.piece.tokens AS tokens)) AS attachments""",
            "aggregate(pieces, 0L, (total, piece) -> total + piece.tokens) AS attachment_tokens",
        )
    )


def _running_totals_sql(term_sql: str) -> str:
    merge_sql = f"array_append(totals, element_at(totals, -1) + {term_sql})"
    return f"slice(aggregate(pieces, array(0), (totals, piece) -> {merge_sql}), 2, size(pieces))"


def _make_piece(text: Column, kind: Column, uri: Column, n_tokens: Column) -> Column:
    return struct(
        text.cast("string").alias("text"),
        kind.cast("string").alias("kind"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


def _to_non_negative_long(value: Column) -> Column:
    return greatest(value.cast("long"), lit(0))
