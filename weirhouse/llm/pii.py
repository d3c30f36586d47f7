"""Detect and redact personally identifiable information (PII) and secrets.

A regular expression finds candidate spans, a validator such as a checksum filters them, and nearby
context words raise or lower each span's score. Neither detection nor redaction requires a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.corpus import apply_arrow_udf

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.3
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
# Issuer prefixes and digit grouping for Visa, Mastercard, Discover and American Express.
_ISSUED_CARD_PATTERN = (
    r"(?:(?=4|5[1-5]|2[2-7]|6[045])(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
    r"|3[47][0-9]{2}(?:[0-9]{11}|[ -][0-9]{6}[ -][0-9]{5}))"
)
# Countries whose IBANs end in a full group of four, keyed by length. Only the length shows where these end.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}
_IBAN_PATTERNS = [
    *(
        rf"(?:{codes})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, codes in FULL_GROUP_IBANS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        pattern: regex that finds leftmost, non-overlapping candidate spans; must run in linear time.
        hint: cheap prefilter regex applied to whole batches; must match every text that contains a span.
        score: base confidence for a validated span, before context adjustment.
        confirms: validator for the matched text. Substrings of a rejected match are not retried.
        supporting, opposing: lowercase context words that raise or lower the score.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        context_words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
        adjustment = context_words.isdisjoint(
            self.opposing.split()
        ) - context_words.isdisjoint(self.supporting.split())
        return round(min(1.0, max(0.0, self.score + adjustment * CONTEXT_WEIGHT)), 6)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    """Check that the text has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(text: str) -> bool:
    """Check that the text has 15 to 34 characters, ignoring spaces, and passes the IBAN mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ip(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def is_ipv6(text: str) -> bool:
    """Check for a valid IPv6 address with at least three groups and a digit, to exclude slices and scoped names."""
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return len(text.replace(":", " ").split()) >= 3 and bool(_extract_digits(text))


def is_phone(text: str) -> bool:
    """Check that the text has 9 to 15 digits, the length of a phone number with its country code."""
    return 9 <= len(_extract_digits(text)) <= 15


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial numbers are in the valid ranges for a US SSN."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(text: str) -> bool:
    """Check for a digit and at least three bits of entropy per character, to exclude placeholders."""
    probabilities = [count / len(text) for count in Counter(text).values()]
    return (
        bool(_extract_digits(text))
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


# The lookbehinds and possessive quantifiers only skip match attempts that would fail anyway.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        supporting="email mail mailto contact write",
        opposing="git ssh npm",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.7,
        confirms=is_ip,
        supporting="ip address host server client",
        opposing="release build section chapter",
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        hint=r"(?:[0-9][ -]?){12}",
        score=0.7,
        confirms=is_card,
        supporting="card credit debit visa mastercard amex cvv expires",
        opposing="isbn tracking serial barcode",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        confirms=is_phone,
        supporting="phone telephone tel mobile call fax",
        opposing="latitude longitude",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # A card number next to an expiry date or another number forms a longer digit run that fails the checksum.
    Recognizer(
        "embedded_card",
        rf"(?<![0-9]){_ISSUED_CARD_PATTERN}(?=[ -][0-9])|(?<=[0-9][ -]){_ISSUED_CARD_PATTERN}(?![0-9])",
        hint=r"(?:[0-9][ -]?){16}",
        score=0.5,
        confirms=is_card,
        supporting="card credit debit visa mastercard amex cvv expires",
        opposing="isbn tracking serial barcode",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!:?\w)",
        hint="::|(?::[0-9A-Fa-f]{1,4}){7}",
        score=0.7,
        confirms=is_ipv6,
        supporting="ip address host server client",
        opposing="fingerprint",
    ),
    Recognizer(
        "iban",
        rf"\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        confirms=is_iban,
        supporting="iban bank account transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]{3}-[0-9]{2}-",
        score=0.4,
        confirms=is_social_security_number,
        supporting="ssn social security taxpayer",
        opposing="part order invoice",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint="[0-9]{3}[.-][0-9]{4}",
        score=0.4,
        supporting="phone telephone tel mobile call fax",
        opposing="part order invoice",
    ),
    Recognizer(
        "secret",
        r"""(?i:token|secret|password|api[_-]?key)["']? {0,4}[:=] {0,4}["']?\K[A-Za-z0-9_+/=-]{16,}+""",
        hint="[A-Za-z0-9_+/=-]{16}",
        score=0.7,
        confirms=looks_random,
        supporting="bearer auth authorization credentials",
        opposing="placeholder dummy",
    ),
)


def detect_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return ``doc_id`` and all validated ``spans`` for every row, regardless of score.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``score``
    from 0 to 1. Spans are sorted by start, then recognizer order. Spans of different kinds may overlap.

    Null or empty texts have no spans. Texts are never truncated. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_spans(texts, recognizers), SPANS_TYPE)

    return docs.select(
        "doc_id",
        apply_arrow_udf(detect_spans, SPANS_TYPE, F.make_valid_utf8("text")).alias(
            "spans"
        ),
    )


def redact(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace spans in ``text`` scoring at least ``min_score`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first span's kind. Null texts
    stay null, and all rows and other columns are preserved.
    """
    redact_fn = partial(_redact_texts, recognizers=recognizers, min_score=min_score)
    return docs.withColumn(
        "text", apply_arrow_udf(redact_fn, pa.string(), F.make_valid_utf8("text"))
    )


def _spans(texts: pa.Array, recognizers: Sequence[Recognizer]) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        )
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            spans_by_row[row] += recognizer.find(text)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _redact_texts(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> pa.Array:
    def replace_spans(text: str, spans: Sequence[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.score >= min_score:
                if span.start >= cursor:
                    parts += text[cursor : span.start], f"<{span.kind.upper()}>"
                cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    rows = zip(texts.to_pylist(), _spans(texts, recognizers))
    return pa.array(
        [replace_spans(text, spans) if spans else text for text, spans in rows],
        pa.string(),
    )
