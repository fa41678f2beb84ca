"""Finding personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every kind has a pattern, a check that a match must pass, and a score.  A word of the kind's context
just before a span raises the score.  Mail and IP addresses, payment cards and international phone
numbers are reported whenever their check passes.  Bank accounts, national phone numbers and social security
numbers are reported from a score of 0.5 on, and only where no other span lies.

A secret is a value of 16 characters or more that is assigned to a name such as token, secret or key.  It is
confirmed by the variety of its characters, which words and plain numbers lack, and reported from the same score
on; other spans may lie in it.

Matches of a kind are the leftmost ones that do not overlap; a match that fails its check is dropped and
its text is not tried again.  Bank accounts are the exception: capitals and numbers that follow one look like
more of it, so its country tells where it ends, and the text after each start is tried again.  Null and empty texts have no spans.  Offsets count code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right is doubled."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(map(int, doubled))) % 10 == 0 if digits else False


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers: letters count from 10, the rest must be 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: re.Pattern
    check: Callable[[str], bool]
    score: float
    context: re.Pattern


def _kind(name: str, pattern: str, check: Callable[[str], bool], score: float, words: str) -> Kind:
    return Kind(name, re.compile(pattern), check, score, re.compile(rf"\b(?:{words})\b", re.IGNORECASE))


_MAIL_CONTEXT = re.compile(r"\b(?:e-?mail|mail|contact|write)\b", re.IGNORECASE)
_BASE = (
    # A run of digits that fails from its first digit on fails from all others too.
    _kind("ip", r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda t: all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in t.split(".")), 0.7, "ip|address|host|server"),
    _kind("card", r"[0-9](?:[ -]?[0-9])+", lambda t: 12 <= len(d := _digits(t)) <= 19 and luhn(d), 0.8, "card|visa|mastercard|credit|debit|payment"),
    _kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(_digits(t)) <= 15, 0.7, "phone|tel|call|mobile|fax"),
)
_FURTHER = (
    _kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", mod97, 0.8, "iban|account|bank"),
    _kind("national_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", lambda t: True, 0.3, "phone|tel|call|mobile|fax"),
    _kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000", 0.3, "ssn|social security"),
)
KINDS = BASE_KINDS + tuple(kind.name for kind in _FURTHER) + ("secret",)
_ASSIGNED = re.compile(r"""(?:=>?|:)[ \t]{0,3}["']?([A-Za-z0-9_+/.~-]{16,}={0,2})""")
#: Names of secrets, with their scores; the name is what stands before the sign of assignment.
_SECRET_NAMES = (
    (re.compile(r"(?:token|secret|passw(?:or)?d|passphrase|credentials?|(?:api|access|private|auth|signing)[_.-]?key)[A-Za-z0-9_-]{0,12}[\"']?[ \t]{0,3}$", re.IGNORECASE), 0.7),
    (re.compile(r"(?:key|auth|pwd|pass|bearer)[\"']?[ \t]{0,3}$", re.IGNORECASE), 0.4),
)
_SECRET_CONTEXT = re.compile(r"\b(?:api|authorization|bearer|client|deploy|env|export|header|login|oauth|private|secrets?)\b", re.IGNORECASE)


#: Countries by the length of their account numbers, from the registry of international bank account numbers.
_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT_CHARS = {country: n for n, countries in _COUNTRIES.items() for country in countries.split()}
_GROUP_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")


def _accounts(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """Tries the ends of groups, the last one first.  Countries that are not in the registry may have any length."""
    at = 0
    while match := kind.pattern.search(text, at):
        start = match.start()
        at = start + 1
        for end in [m.start() for m in _GROUP_END.finditer(text, start + 15, match.end())][::-1]:
            account = text[start:end].replace(" ", "")
            if len(account) == _ACCOUNT_CHARS.get(account[:2], max(15, len(account))) and kind.check(account):
                yield start, end
                at = end
                break


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right from each @, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at)
        free = at + 1
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _secrets(text: str) -> Iterator[tuple[int, int, float]]:
    for match in _ASSIGNED.finditer(text):
        value, before = match[1], text[max(0, match.start() - CONTEXT_CHARS) : match.start()]
        kinds = sum(any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper))
        if kinds > 1 and len(set(value)) >= 8:
            score = next((score for names, score in _SECRET_NAMES if names.search(before)), 0.0)
            if score and (score := _scored(text, match.start(), score, _SECRET_CONTEXT)) >= MIN_SCORE:
                yield *match.span(1), score


def _scored(text: str, start: int, score: float, context: re.Pattern) -> float:
    return min(1.0, score + 0.3 * bool(context.search(text, max(0, start - CONTEXT_CHARS), start)))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, by start and then by kind."""
    if not text:
        return []
    found = [("email", a, b, _scored(text, a, 0.9, _MAIL_CONTEXT)) for a, b in _mails(text)]
    secrets = [("secret", *secret) for secret in _secrets(text)]
    if _DIGIT.search(text):
        for kind in _BASE:
            found += [(kind.name, m.start(), m.end(), _scored(text, m.start(), kind.score, kind.context)) for m in kind.pattern.finditer(text) if kind.check(m[0])]
        for kind in _FURTHER:
            for start, end in _accounts(kind, text) if kind.name == "iban" else [m.span() for m in kind.pattern.finditer(text) if kind.check(m[0])]:
                if not any(a < end and start < b for _, a, b, _ in found):
                    score = _scored(text, start, kind.score, kind.context)
                    if score >= MIN_SCORE:
                        found.append((kind.name, start, end, score))
    return sorted(found + secrets, key=lambda span: (span[1], KINDS.index(span[0])))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row, the spans with kind, start, end and score."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), span)) for span in find_spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, span_type)], ["id", "spans"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")
