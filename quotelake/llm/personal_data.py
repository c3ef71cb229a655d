"""Personal data in texts: patterns propose, checksums confirm, context scores.

``find_spans`` finds e-mail and IP addresses, payment cards and phone numbers by
their form, and bank accounts and social security numbers where a checksum or
the words around them speak for it. Offsets are code points, ends exclusive.
Each search takes time in proportion to the text, also on long runs of letters
or digits.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed; the first four need no context.
FORMAL_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAL_KINDS, "iban", "ssn")
MIN_SCORE = 0.5

# Words that make a proposal of each kind more likely when they stand near it.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "debit"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "bic", "transfer"),
    "ssn": ("ssn", "social", "security"),
}
_NEAR = 40
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot start inside a run of digits unless it also matches from the
# start of the run, so only starts of runs are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an account in each country that issues them.
_IBAN_LENGTHS = {country: int(length) for length, countries in (group.split(":") for group in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split())
    for country in countries.split(",")}
_SSN = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[a-z][a-z-]*")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Checksum of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, True
        at = text.find("@", max(at + 1, done))


def _matches(pattern: re.Pattern, text: str, valid):
    for m in pattern.finditer(text):
        yield *m.span(), valid(m[0])


def _card(found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _iban(found: str) -> bool:
    account = found.replace(" ", "")
    return 15 <= len(account) <= 34 and mod_97(account)


def _ibans(text: str):
    """Bank accounts, each as long as its country has them: words or numbers that
    follow in the same groups of four are not part of it."""
    at = 0
    while m := _IBAN.search(text, at):
        start, end = m.span()
        length = _IBAN_LENGTHS.get(m[0][:2])
        if length:
            places = [k for k in range(start, end) if text[k] != " "]
            if len(places) >= length:
                end = places[length - 1] + 1
        whole = end == m.end() or not text[end].isalnum()
        valid = whole and _iban(text[start:end])
        yield start, end, valid
        # What failed may have taken in the beginning of an account.
        at = end if valid else start + 4


def find_spans(text: str | None) -> list[Span]:
    """Personal data in a text, by kind as in ``KINDS`` and then by place.

    A proposal that fails its check is dropped; only for bank accounts, the search goes
    on inside it. Form alone gives the four
    formal kinds their place; a checksum confirms a bank account; a social
    security number, which has none, needs a context word nearby.
    """
    if not text:
        return []
    proposed = {
        "email": _emails(text),
        "ip": _matches(_IP, text, lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                                for p in m.split("."))),
        "card": _matches(_CARD, text, _card),
        "phone": _matches(_PHONE, text, lambda m: 9 <= len(_NOT_DIGIT.sub("", m)) <= 15) if "+" in text else (),
        "iban": _ibans(text),
        "ssn": _matches(_SSN, text, lambda m: m[:3] not in ("000", "666") and m[0] != "9"),
    }
    form = {"card": 0.7, "iban": 0.7, "ssn": 0.3}
    spans = []
    for kind in KINDS:
        for start, end, valid in proposed[kind]:
            if valid:
                around = f"{text[max(0, start - _NEAR):start]} {text[end:end + _NEAR]}".lower()
                near = not set(CONTEXT_WORDS[kind]).isdisjoint(_WORD.findall(around))
                score = form.get(kind, 0.6) + 0.3 * near
                if score >= MIN_SCORE:
                    spans.append(Span(kind, start, end, round(score, 2)))
    return spans


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap become one, named for the first of them.
    """
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return text if not parts else "".join(parts) + text[done:]


def spans(text: Column) -> Column:
    """``find_spans`` of a text column, as an array of structs."""
    @F.pandas_udf("array<struct<kind string, start long, end long, score double>>")
    def apply(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: [s._asdict() for s in find_spans(t)])
    return apply(text)


def redacted(text: Column) -> Column:
    """``redact`` of a text column; null stays null."""
    @F.pandas_udf("string")
    def apply(batch: pd.Series) -> pd.Series:
        return batch.map(redact)
    return apply(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the formal kinds, their
    digest, all spans as ``kind:start:end``, and the scores of these. Null and empty texts have none."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def formal(found: Column) -> Column:
        return F.filter(found, lambda s: s.kind.isin(*FORMAL_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = docs.select("doc_id", spans(F.col("text")).alias("found"))
    return found.select("doc_id", *map(count, FORMAL_KINDS), F.sha2(listed(formal(F.col("found"))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))
