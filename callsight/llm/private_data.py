"""Finding and masking personal data: addresses, accounts and numbers of people.

An automaton finds anchors, the characters and words that every kind of personal
data must contain: at-signs, plus signs, ``://``, digits and words such as "IBAN".
A small parser per kind then expands from the anchor to the exact boundaries and
validates what it found. Text without anchors costs one pass of the automaton.

Odd input: NULL and empty texts have no spans. Each input row gives one result row.
Columns other than the id and the text are ignored by ``find_private_data``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGIT_RUN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Credentials before the host of a URL, and account numbers named as such.
URL_LOGIN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/?#@:]+:[^\s/?#@]+@")
ACCOUNT = re.compile(r"[\s:#.=]{1,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,19})(?![A-Za-z0-9])")
ACCOUNT_CUES = ["IBAN", "Iban", "iban", "account number", "Account number", "account no", "Account no",
                "Kontonummer", "numéro de compte", "número de cuenta"]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "email")
    found.add_word("+", "phone")
    found.add_word("://", "login")
    for cue in ACCOUNT_CUES:
        found.add_word(cue, "account")
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def parse_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """All spans (kind, start, end) of one text, by kind and then by start.

    Matches of a kind never overlap: an anchor inside the last match of its kind is
    passed over, also if that match failed validation.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in [*BASE_KINDS, "login", "account"]}
    done = dict.fromkeys([*found, "digits"], 0)
    for end, kind in anchors.iter(text):
        if kind == "digit":
            if end >= done["ip"] and (m := IP.match(text, end)):
                done["ip"] = m.end()
                if all(len(digits := part.lstrip("0")) <= 3 and int(digits or 0) <= 255 for part in m.groups()):
                    found["ip"].append(("ip", m.start(), m.end()))
            elif end >= done["ip"]:
                # No address starts in this run of digits; the next run may start one.
                done["ip"] = _end_of_digits(text, end)
            if end >= done["card"]:
                m = DIGIT_RUN.match(text, end)
                done["card"] = m.end() if m else end + 1
                digits = re.sub(r"[^0-9]", "", m.group()) if m else ""
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(("card", m.start(), m.end()))
        elif kind == "phone":
            if end >= done["phone"] and (m := PHONE.match(text, end)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                    found["phone"].append(("phone", m.start(), m.end()))
        elif kind == "email":
            start = end
            while start > done["email"] and LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < end and (m := EMAIL.match(text, start)):
                done["email"] = m.end()
                found["email"].append(("email", m.start(), m.end()))
        elif kind == "login":
            start = end - 2
            while start > done["login"] and (text[start - 1].isalnum() or text[start - 1] in "+.-") and text[start - 1].isascii():
                start -= 1
            if m := URL_LOGIN.match(text, start):
                done["login"] = m.end()
                found["login"].append(("login", m.start(), m.end()))
        elif end >= done["account"] and (m := ACCOUNT.match(text, end + 1)):
            done["account"] = m.end()
            if m.group(1)[0].isdigit() or _iban(m.group(1)):
                found["account"].append(("account", m.start(1), m.end(1)))
    return [span for spans in found.values() for span in spans]


def _end_of_digits(text: str, start: int) -> int:
    while start < len(text) and text[start] in "0123456789":
        start += 1
    return start


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and spans of personal data in every whole text, in one pass without a shuffle.

    ``spans`` lists ``kind:start:end`` in code points, the end exclusive;
    ``base_sha256`` is the digest of that list for the kinds in ``BASE_KINDS`` alone.
    """
    # Ids travel as text: pandas would round large ones in a batch where another is missing.
    schema = "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = _anchors()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = parse_spans(text or "", anchors)
                base = [span for span in spans if span[0] in BASE_KINDS]
                kinds = [span[0] for span in base]
                rows.append((*map(kinds.count, BASE_KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(search, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def masked(text: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; NULL stays NULL.

    Where spans of two kinds overlap, the one that starts first is replaced whole and
    the other's remainder goes with it.
    """
    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()

        def one(value: str | None) -> str | None:
            spans = sorted((start, end, kind) for kind, start, end in parse_spans(value or "", anchors))
            if not spans:
                return value
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [value[at:start], f"<{kind}>"]
                at = max(at, end)
            return "".join([*parts, value[at:]])

        for batch in batches:
            yield batch.map(one)

    return mask(text)
