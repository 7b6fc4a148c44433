"""PII detection: match candidate spans by pattern, validate them, and score them by context."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.llm.batches import Batches, chunk_by_bytes
from fieldsieve.llm.columns import text_or_empty

SpanMatcher = Callable[[str], Iterator[tuple[int, int]]]
Span = tuple[str, int, int, float]

SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15
# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order release serial sku version".split()
)

EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
WORD_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A valid candidate span starts with the base `score`. A nearby `context` word raises the score,
    and a nearby word from `NEGATIVE_CONTEXT_WORDS` lowers it.
    """

    kind: str
    propose: SpanMatcher
    is_valid: Callable[[str], bool]
    score: float
    context: frozenset[str]


def regex_matcher(pattern: str) -> SpanMatcher:
    """Return a matcher that yields the leftmost non-overlapping matches of `pattern`."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each `@` to avoid quadratic time on long words."""
    search_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, search_start


IBAN_MATCHER = regex_matcher(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)


def bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing digits or capitals matched as extra groups."""
    for start, end in IBAN_MATCHER(text):
        while (
            not is_iban(text[start:end])
            and (last_space := text.rfind(" ", start, end)) > 0
        ):
            end = last_space
        yield start, end


def extract_digits(value: str) -> str:
    return NON_DIGIT_PATTERN.sub("", value)


def is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card_number(value: str) -> bool:
    """Check that `value` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_phone_number(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def is_iban(value: str) -> bool:
    """Check that `value` has 15 to 34 non-space characters and passes ISO 7064 MOD 97-10."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_resident_id(value: str) -> bool:
    """Validate the ISO 7064 MOD 11-2 checksum of a Chinese resident identity number."""
    digits = (
        10 if character in "Xx" else int(character) for character in reversed(value)
    )
    return sum(digit << position for position, digit in enumerate(digits)) % 11 == 1


def is_social_security_number(value: str) -> bool:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


PHONE_CONTEXT_WORDS = frozenset(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
)

# The first four kinds score above MIN_SCORE in any context. The last two have no checksum and
# their patterns are too common to accept without a supporting context word.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        propose=mail_addresses,
        is_valid=bool,
        score=0.85,
        context=frozenset("contact correo courriel email mail write".split()),
    ),
    Recognizer(
        kind="ip",
        propose=regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        is_valid=is_ip_address,
        score=0.7,
        context=frozenset("address client host ip login server".split()),
    ),
    Recognizer(
        kind="card",
        propose=regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=is_card_number,
        score=0.8,
        context=frozenset(
            "amex card carte credit debit karte mastercard tarjeta visa".split()
        ),
    ),
    Recognizer(
        kind="phone",
        propose=regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=is_phone_number,
        score=0.7,
        context=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        propose=bank_accounts,
        is_valid=is_iban,
        score=0.9,
        context=frozenset("account bank compte cuenta iban konto transfer".split()),
    ),
    Recognizer(
        kind="resident_id",
        propose=regex_matcher(
            r"[1-9](?<![0-9]{2})[0-9]{5}(?:19|20)[0-9]{9}[0-9Xx](?![0-9])"
        ),
        is_valid=is_resident_id,
        score=0.6,
        context=frozenset("id identity resident 身份证 身份证号 身份证号码".split()),
    ),
    Recognizer(
        kind="ssn",
        propose=regex_matcher(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        is_valid=is_social_security_number,
        score=0.35,
        context=frozenset("security social ssn taxpayer".split()),
    ),
    Recognizer(
        kind="local_phone",
        propose=regex_matcher(
            r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}+(?![0-9])"
        ),
        is_valid=is_phone_number,
        score=0.25,
        context=PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return (kind, start, end, score) by recognizer, then start. Failed matches aren't retried."""
    return [
        (recognizer.kind, start, end, score)
        for recognizer in recognizers
        for start, end in recognizer.propose(text)
        if recognizer.is_valid(text[start:end])
        and (score := _score_in_context(recognizer, text, start, end)) >= min_score
    ]


def _score_in_context(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    context_words = set(
        WORD_PATTERN.findall(
            f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    bonus = CONTEXT_BONUS if context_words & recognizer.context else 0
    penalty = NEGATIVE_CONTEXT_PENALTY if context_words & NEGATIVE_CONTEXT_WORDS else 0
    return round(min(recognizer.score + bonus, 1) - penalty, 2)


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with `<KIND>`, merging overlaps into the earliest span (longest on ties)."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, PII `spans` and `redacted` text for each row, without a shuffle.

    Span offsets are in code points and end-exclusive. Spans of different kinds may overlap. Null
    text is treated as empty and has no spans. Long texts are scanned in full, in linear time. Null
    ids and duplicate rows pass through, empty input produces empty output, and extra columns are
    ignored.
    """

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                texts = batch["text"][chunk].to_pylist()
                spans = [find_spans(text, recognizers, min_score) for text in texts]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "spans": pa.array(spans, pa.list_(SPAN_ARROW_TYPE)),
                        "redacted": pa.array(map(redact, texts, spans), pa.string()),
                    }
                )

    text = F.make_valid_utf8(text_or_empty("text"))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(
        scan_batches, f"doc_id long, spans {SPANS_SCHEMA}, redacted string"
    )
