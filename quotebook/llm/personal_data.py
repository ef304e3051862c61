"""Find and mask personal data: anchors first, then small local parsers.

An Aho-Corasick automaton passes once over each text and reports anchors: at-signs,
plus signs, digits, address schemes and words that announce identifiers.  Around an
anchor a parser expands to the boundaries of an e-mail address, number, address or
account and validates it.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.llm.text_batches import rows_with_text
from quotebook.llm.worker_memory import start_operator

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret", "street")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9\x20-]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
# Characters of an account number by country; the text behind it may look like more of it.
_IBAN_SIZES = {country: int(size) for size, countries in (line.split(":") for line in """15:NO
16:BE
18:DK FI FK FO GL NL SD
19:MK SI
20:AT BA EE KZ LT LU MN XK
21:CH HR LI LV
22:BG BH CR DE GB GE IE ME RS VA
23:AE GI IL IQ OM SO TL
24:AD CZ ES MD PK RO SA SE SK TN VG
25:LY PT ST
26:IS TR
27:BI DJ FR GR IT MC MR SM
28:AL AZ BY CY DO GT HN HU LB NI PL SV
29:BR EG PS QA UA
30:JO KW MU YE
31:MT SC
32:LC
33:RU""".splitlines()) for country in countries.split()}
_ACCOUNT = re.compile(r"(?:\x20?(?:no|nr|number|id)\b\.?)?\s{0,3}[:=#]?\s{0,3}([0-9](?:[\x20-]?[0-9]){5,19})(?![0-9])", re.I)
_SECRET = re.compile(r"\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_/+.-]{12,}={0,2})")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
_STREET = re.compile(r"[0-9]{1,5}[A-Za-z]?(?:\x20[A-Z][A-Za-z'.-]{1,30}){1,4}$")

_CUES = {
    "account": ["account", "acct", "konto", "iban", "passport"],
    "secret": ["password", "passwd", "token", "secret", "api_key", "apikey"],
    "key": ["AKIA"],
    "street": [" Street", " Avenue", " Road", " Lane", " Boulevard"],
}


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """The checksum of international bank account numbers."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _iban(found: str) -> str:
    """What belongs to the account number that ``found`` starts with; all of it if its country is unknown."""
    size = _IBAN_SIZES.get(found[:2])
    own = re.match(rf"(?:\x20?[A-Z0-9]){{{size}}}", found) if size else None
    return own[0] if own else found


def _addresses(text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Spans of four numbers of at most 255 joined by dots, taken four by four from each chain of numbers."""
    for chain in _NUMBERS.finditer(text, start, end):
        numbers, at = chain[0].split("."), chain.start()
        for i in range(0, len(numbers) - 3, 4):
            size = sum(map(len, numbers[i:i + 4])) + 3
            if all(len(part) <= 3 and int(part or "0") <= 255 for part in (n.lstrip("0") for n in numbers[i:i + 4])):
                yield at, 1, at + size
            at += size + 1


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("digit", 1))
    for sign, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(sign, (kind, len(sign)))
    for kind, words in _CUES.items():
        for word in words:
            for form in {word} if kind in ("key", "street") else {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all personal data in a text, in that order.

    Of each of the first four kinds, these are the leftmost matches that don't
    overlap and pass their check.  Places count code points, ends are exclusive.
    """
    spans = []
    # Where the last match or examined stretch of each parser ended.
    mail = dotted = grouped = phone = 0
    for last, (kind, size) in _anchors().iter(text):
        at = last - size + 1
        if kind == "digit":
            if at >= dotted:
                dotted = _DOTTED.match(text, at).end()
                if dotted - at > 6:
                    spans += _addresses(text, at, dotted)
            if at >= grouped:
                grouped = _GROUPED.match(text, at).end()
                if grouped - at >= 12:
                    for m in _CARD.finditer(text, at, grouped):
                        digits = _NOT_DIGIT.sub("", m[0])
                        if 12 <= len(digits) <= 19 and passes_luhn(digits):
                            spans.append((m.start(), 2, m.end()))
        elif kind == "at":
            start = at
            while start > mail and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                mail = m.end()
                spans.append((start, 0, mail))
        elif kind == "plus":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    spans.append((at, 3, phone))
        elif kind == "scheme":
            if m := _LOGIN.match(text, last + 1, last + 300):
                spans.append((last + 1, 5, m.end() - 1))
        elif kind == "account":
            if m := _ACCOUNT.match(text, last + 1):
                spans.append((m.start(1), 4, m.end(1)))
            elif (m := _IBAN.search(text, last + 1, last + 45)) and is_iban(own := _iban(m[0])):
                spans.append((m.start(), 4, m.start() + len(own)))
        elif kind == "secret":
            if (m := _SECRET.match(text, last + 1)) and any(c.isdigit() for c in m[1]):
                spans.append((m.start(1), 6, m.end(1)))
        elif kind == "key":
            if m := _ACCESS_KEY.match(text, at):
                spans.append((at, 6, m.end()))
        elif m := _STREET.search(text[max(0, at - 130):last + 1]):
            spans.append((last + 1 - len(m[0]), 7, last + 1))
    return sorted(set(spans))


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace every span by its kind in brackets; overlapping spans become one, named by the first."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """All personal data of every text; a null text has none.

    Returns ``row`` (the columns named by ``carry``) and ``spans``, an array of
    ``kind``, ``start`` and ``end`` by start, then by the order of :data:`KINDS`.
    """
    return _per_text(documents, carry, text, "spans array<struct<kind:string,start:int,end:int>>",
                     lambda t, spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])


def mask_personal_data(documents: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The same table with personal data masked in ``text``; ``n_chars``, if there, is counted anew.

    Texts without personal data, nulls among them, stay as they are.
    """
    found = _per_text(documents, documents.columns, text, "masked string",
                      lambda t, spans: mask(t, spans) if spans else None)
    new = {text: F.coalesce("masked", F.col("row")[text])}
    if n_chars in documents.columns:
        new[n_chars] = F.when(F.col("masked").isNull(), F.col("row")[n_chars]).otherwise(
            F.length("masked").cast(documents.schema[n_chars].dataType))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def _per_text(documents: DataFrame, carry: list[str], text: str, schema: str, describe) -> DataFrame:
    frame, texts = rows_with_text(documents, carry, text)
    result = T.StructType([frame.schema["row"], *T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        start_operator("personal data")
        kind = to_arrow_type(result[1].dataType)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [describe(t, personal_spans(t)) if t else describe("", []) for t in texts(part).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], result.names)

    return frame.mapInArrow(run, result)
