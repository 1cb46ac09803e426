"""PII detection for e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules match well-formed values. A character-level tagger adds what they miss, such as a card
number with an invalid check digit, a phone number without a country code or an address written with
`[at]`. Long numbers with neither a valid check digit nor a card network prefix are ignored.

The tagger is trained on labelled spans from a bounded sample. Without labels, the rules label the
sample and their matches are augmented with non-standard formats. Detection requires no shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.arrays import runs
from ledgerloom.llm.char_tagger import CharTagger, encode_symbols
from ledgerloom.llm.corpus import map_texts
from ledgerloom.llm.training import SampleBound

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"

_TRAINING_STEPS = 600
# Leading digits used by the major card networks.
_CARD_NETWORK_PREFIXES = "2[2-7]|3[04-9]|4[0-9]|5[0-8]|6[02-57]"
# A tagged span is reported only if it matches the pattern for its kind.
_REQUIRED_PATTERNS = {
    "email": r"\S\s?(@|[\[(]at[\])])\s?\S",
    "ip": r"\d(\D+\d+){3}",
    "card": rf"(?<!\d)({_CARD_NETWORK_PREFIXES})(\D?\d){{11}}",
    # Exclude dates (too few digits) and ISBNs (a separate trailing check digit).
    "phone": r"^\D*\d(\D{0,2}\d){7,13}\d\D*$",
}
_EMAIL_PATTERN = re.compile(rf"(?<!\S)\S*?{_REQUIRED_PATTERNS['email']}\S*")
# Matches when a word or number continues past a span boundary, reading outward from the span.
_TOKEN_CONTINUATION = re.compile(r"[^\W_]|[.:-]\d")
_CONTEXT_CHARS = 100
# Augmentation formats for each kind, plus non-PII numbers as hard negatives. `#` is any digit.
_EMAIL_SEPARATORS = (
    ("@", "."),
    (" [at] ", "."),
    ("(at)", "."),
    ("[at]", "[dot]"),
    (" @ ", "."),
)
_PII_TEMPLATES = {
    "ip": ("1##.1##.#.##", "##.#.#.#", "1##[.]##[.]1##[.]##", "##[.]1##[.]#[.]1##"),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "#" * 16,
    ),
    "phone": (
        *("(###) ###-####", "###-###-####", "###.###.####", "### ### ####"),
        *("0## #### ####", "+## ## #### ####", "+###########"),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##",
        "19##-20##",
        "19##-0#-1#",
        "1#/0#/20##",
        "1#.0#.20##",
        "##:##",
        "20##-0#-1# ##:##",
    ),
    *(
        "##.##",
        "#.#########",
        "#,###",
        "#,###,###",
        "##%",
        "$###",
        "#####",
        "########",
        "(##)",
    ),
    *("#.#.#", "978-#-###-#####-#"),
)
_AUGMENTED_MATCH_COUNT = 4000

type Span = tuple[str, int, int]


class Rule(NamedTuple):
    """A regex `pattern` and a match validator. `run` is its leading repeated character class."""

    pattern: str
    accepts: Callable[[str], bool]
    run: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches.

        A pattern that fails at the start of a run fails throughout it. Skipping the rest of the run
        keeps the search linear on text with a very long token.
        """
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        pos = 0
        while match := match_regex.match(text, pos) or search_regex.search(text, pos):
            yield match
            pos = match.end()


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


RULES = {
    "email": Rule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": Rule(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip, "[0-9]"),
    "card": Rule(r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": Rule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(RULES)


def train_on_spans(
    examples: DataFrame,
    limits: SampleBound = SampleBound(),
    steps: int = _TRAINING_STEPS,
) -> CharTagger:
    """Train a tagger on a sample of `doc_id, text, spans`.

    `limits` applies separately to documents with and without spans. A span has `kind, start, end`,
    and is ignored if a field is null or its kind is not in `KINDS`.
    """
    labels = examples.selectExpr("doc_id", "size(spans) > 0 AS label")
    fields = ("kind", "start", "end")
    sample = [
        (
            row["text"],
            [tuple(map(span.get, fields)) for span in row["spans"] or [] if span],
        )
        for row in limits.draw(examples, labels, "spans").to_pylist()
    ]
    return fit_tagger(sample, steps)


def train_on_rules(
    docs: DataFrame,
    limits: SampleBound = SampleBound(800, 3_000_000),
    steps: int = _TRAINING_STEPS,
) -> CharTagger:
    """Train a tagger on a sample labelled by the rules.

    `limits` applies separately to texts with and without a digit or `@`. If no pattern matches in
    the sample, the tagger detects nothing.
    """
    labels = docs.select("doc_id", col("text").rlike("[0-9@]").alias("label"))
    return fit_tagger(
        generate_rule_examples(limits.draw(docs, labels)["text"].combine_chunks()),
        steps,
    )


def fit_tagger(examples: Iterable[tuple[str, list[Span]]], steps: int) -> CharTagger:
    """Fit a tagger on `(text, spans)` pairs."""
    examples = list(examples)
    symbols, offsets = encode_symbols(
        pa.array([text + "\n" for text, _ in examples], pa.string())
    )
    tags = np.zeros(len(symbols), np.uint8)
    for (text, spans), offset in zip(examples, offsets):
        for kind, start, end in spans:
            if kind in KINDS and None not in (start, end):
                tags[offset : offset + len(text)][start:end] = KINDS.index(kind) + 1
    tagger = CharTagger.untrained(len(KINDS) + 1)
    tagger.learn(symbols, tags, steps)
    return tagger


def generate_rule_examples(
    texts: pa.Array, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield text excerpts labelled by the rules (without the Luhn check), then synthetic examples.

    Each synthetic example has an augmented match and a hard negative. Both are surrounded by random
    words from the sample, so only their format distinguishes them, even when matches are scarce.
    """
    rng, matches, words = random.Random(seed), [], ["a"]

    def is_plausible_match(kind: str, found: str) -> bool:
        return (
            13 <= sum(map(str.isdigit, found)) <= 19
            if kind == "card"
            else _is_valid_match(kind, found)
        )

    # Consecutive card numbers form one overlong match and would be labelled as non-PII.
    texts = pc.replace_substring_regex(texts, "([0-9]{13,19})( [0-9]{13,19})+", r"\1")
    for text, spans in zip(
        texts.to_pylist(), _find_rule_spans(texts, is_plausible_match)
    ):
        yield _trim_context(text, spans)
        matches += [
            (kind, text[start:end])
            for kind, start, end in spans
            if end - start < _CONTEXT_CHARS
        ]
        words += [
            word
            for word in text[:_CONTEXT_CHARS].split()
            if not re.search("[0-9@]", word)
        ]
    for kind, found in (
        rng.choices(matches, k=_AUGMENTED_MATCH_COUNT) if matches else ()
    ):
        before, between, after = (" ".join(rng.choices(words, k=5)) for _ in range(3))
        augmented = _augment_match(
            kind, found, "".join(filter(str.isalpha, before)) or "a", rng
        )
        hard_negative = _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        punctuation = rng.choice(("", "", "", ".", ","))
        start = len(before) + 1
        span = kind, start, start + len(augmented)
        yield f"{before} {augmented}{punctuation} {between} {hard_negative}{punctuation} {after}", [
            span
        ]


def detect_pii(
    docs: DataFrame,
    tagger: CharTagger,
    keep_cols: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Return `keep_cols` and the PII `spans`. With `redact`, add the text masked with `[KIND]`.

    A span has `kind, start, end, by_rule`, with code point offsets and an exclusive end. Spans are
    ordered by `KINDS`, then by start. All rule matches are kept. Tagger spans are added if they
    overlap no rule match and contain the digits or at sign their kind requires. Texts are not
    truncated, and a null or empty text has no spans. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input returns an empty result.
    """

    def detect_batch(texts: pa.Array) -> list:
        spans_by_row = _detect_spans(texts, tagger)
        return (
            [spans_by_row, list(map(_redact_spans, texts.to_pylist(), spans_by_row))]
            if redact
            else [spans_by_row]
        )

    schema = f"spans {SPANS_TYPE}, redacted string" if redact else f"spans {SPANS_TYPE}"
    return map_texts(docs, detect_batch, schema, keep_cols)


def _detect_spans(texts: pa.Array, tagger: CharTagger) -> list[list[dict]]:
    symbols, offsets = encode_symbols(texts)
    spans_by_row = [
        [(*span, True) for span in spans]
        for spans in _find_rule_spans(texts, _is_valid_match)
    ]
    rule_mask = np.zeros(len(symbols), bool)
    for spans, offset in zip(spans_by_row, offsets):
        for _, start, end, _ in spans:
            rule_mask[offset + start : offset + end] = True

    tags = tagger.tag(symbols, offsets)
    starts, ends = runs(tags > 0, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    strings = texts.to_pylist()
    for row, start, end in zip(rows, starts, ends):
        local_start = start - offsets[row]
        local_end = end - offsets[row]
        kind = _classify_span(strings[row][local_start:local_end], tags[start:end])
        span = _trim_span(strings[row], kind, local_start, local_end)
        if not rule_mask[start:end].any() and _is_plausible_span(strings[row], *span):
            spans_by_row[row].append((*span, False))
    fields = ("kind", "start", "end", "by_rule")
    return [
        [
            dict(zip(fields, span))
            for span in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        ]
        for spans in spans_by_row
    ]


def _classify_span(found: str, tags: np.ndarray) -> str:
    """Classify a span by majority tag, using digit count to distinguish card and phone numbers.

    The model is too small to count digits. A digits-only span is never reclassified as a phone.
    """
    kind = KINDS[np.bincount(tags).argmax() - 1]
    digit_count = sum(map(str.isdigit, found))
    if kind == "phone" and digit_count > 15:
        return "card"
    if kind == "card" and 9 <= digit_count < 13 and not found.isdigit():
        return "phone"
    return kind


def _trim_span(text: str, kind: str, start: int, end: int) -> Span:
    """Trim neighbouring words from a tagged e-mail span. Other kinds are returned unchanged."""
    if kind == "email" and (
        addresses := list(_EMAIL_PATTERN.finditer(text[start:end]))
    ):
        return kind, start + addresses[0].start(), start + addresses[-1].end()
    return kind, start, end


def _is_plausible_span(text: str, kind: str, start: int, end: int) -> bool:
    """Check that a tagged span has its required pattern and is not part of a longer token."""
    before = text[max(start - 2, 0) : start][::-1]
    after = text[end : end + 2]
    is_standalone = kind == "email" or not any(
        map(_TOKEN_CONTINUATION.match, (before, after))
    )
    return is_standalone and bool(re.search(_REQUIRED_PATTERNS[kind], text[start:end]))


def _is_valid_match(kind: str, found: str) -> bool:
    return RULES[kind].accepts(found)


def _find_rule_spans(
    texts: pa.Array, validator: Callable[[str, str], bool]
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than `re`.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            matches = rule.matches(texts[row].as_py())
            spans_by_row[row] += [
                (kind, *match.span()) for match in matches if validator(kind, match[0])
            ]
    return spans_by_row


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= pos:
            parts += [text[pos : span["start"]], f"[{span['kind'].upper()}]"]
        pos = max(pos, span["end"])
    return "".join(parts) + text[pos:]


def _trim_context(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """Shorten long gaps between spans and return the text with adjusted span offsets."""
    excerpt, adjusted_spans, pos = "", [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= pos:
            excerpt += _shorten_unmatched_text(text[pos:start])
            adjusted_spans.append((kind, len(excerpt), len(excerpt) + end - start))
            excerpt, pos = excerpt + text[start:end], end
    return excerpt + _shorten_unmatched_text(text[pos:]), adjusted_spans


def _augment_match(kind: str, found: str, letters: str, rng: random.Random) -> str:
    if kind != "email":
        return _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    at, dot = rng.choice(_EMAIL_SEPARATORS)
    address = re.sub(r"\.?[0-9]+", "", found) if rng.random() < 0.5 else found
    # Randomise the letters so the tagger does not overfit to the few domains in the sample.
    address = re.sub("[a-z]", lambda _: rng.choice(letters), address)
    return address.replace(".", dot).replace("@", at)


def _shorten_unmatched_text(text: str) -> str:
    """Shorten long unmatched text to its two ends and the context of the first digit in between."""
    if len(text) <= 2 * _CONTEXT_CHARS:
        return text
    digit = re.compile("[0-9]").search(text, _CONTEXT_CHARS, len(text) - _CONTEXT_CHARS)
    middle = (
        text[digit.start() - _CONTEXT_CHARS // 2 : digit.start() + _CONTEXT_CHARS]
        if digit
        else ""
    )
    return f"{text[:_CONTEXT_CHARS]} {middle} {text[-_CONTEXT_CHARS:]}"


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub("#", lambda _: rng.choice("0123456789"), template)
