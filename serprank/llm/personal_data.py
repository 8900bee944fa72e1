"""Finds personal data around anchors.

One pass of an Aho-Corasick automaton over a text finds the places where
personal data can be: at-signs, plus signs, digits, URL schemes with a login, and words that
announce an account number or a secret. From each anchor a small parser walks to the span's
borders and validates it, so that text without anchors costs next to nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm.tables import table
from serprank.session import ship_package

KINDS = ("email", "ip", "card", "phone", "iban", "account", "login", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile("[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[^A-Za-z0-9]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:no|nr|number)\b\.?)?[ :#=]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
# Words that announce a number; each is looked for in lower case, capitalised and in capitals.
ACCOUNT_CUES = ("account", "acct", "konto", "cuenta", "compte")
# Names to which keys, tokens and passwords are assigned, perhaps as a part of a longer name.
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key", "private_key")
_SECRET = re.compile(r"""[A-Za-z_-]{0,16}["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([A-Za-z0-9_./+=~-]{16,})(?![A-Za-z0-9])""")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, (1, "digit"))
    found.add_word("@", (1, "at"))
    found.add_word("+", (1, "plus"))
    found.add_word("://", (3, "scheme"))
    for cue, kind in [("iban", "iban"), *((c, "account") for c in ACCOUNT_CUES), *((c, "secret") for c in SECRET_CUES)]:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, (len(form), kind))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-digit test of payment cards."""
    total = 0
    for k, ch in enumerate(reversed(digits)):
        d = int(ch) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether an account number without spaces has the right length and remainder."""
    moved = text[4:] + text[:4]
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def random_looking(text: str) -> bool:
    """Whether a value may be a key: letters and digits mixed, with eight different characters or more."""
    return any(c.isdigit() for c in text) and any(c.isalpha() for c in text) and len(set(text)) >= 8


def _iban_end(text: str, start: int, end: int) -> int:
    """The end of the longest valid account number in groups from ``start``, or 0: a following word may look like a group."""
    while end - start >= 15:
        if (end == len(text) or not text[end].isalnum()) and valid_iban(text[start:end].replace(" ", "")):
            return end
        end = text.rfind(" ", start, end)
    return 0


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """All spans as (start, number of the kind, end), sorted.

    Email, IP address, card and phone matches are those of their patterns,
    leftmost and without overlap within a kind; a match that fails its check is
    skipped as a whole. The other kinds are found only behind their cue.
    """
    out: list[tuple[int, int, int]] = []
    email = ip = card = phone = secret = 0  # where the next match of each kind may start
    for last, (length, kind) in automaton.iter(text):
        at = last - length + 1
        if kind == "digit":
            if at >= card:
                found = _CARD.match(text, at)
                card = found.end() if found else at + 1
                # A single digit is no match.
                if found and 12 <= card - at:
                    digits = found[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        out.append((at, 2, card))
            if at >= ip:
                found = _IP.match(text, at)
                # Where the first digit of a number starts no address, the others start none either.
                ip = (found or _DIGITS.match(text, at)).end()
                if found and all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found.groups()):
                    out.append((at, 1, ip))
        elif kind == "at":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            found = _DOMAIN.match(text, at + 1) if start < at else None
            if found:
                email = found.end()
                out.append((start, 0, email))
        elif kind == "plus":
            if at >= phone and (found := _PHONE.match(text, at)):
                phone = found.end()
                if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                    out.append((at, 3, phone))
        elif kind == "scheme":
            if found := _LOGIN.match(text, last + 1):
                out.append((last + 1, 6, found.end()))
        elif kind == "iban":
            if (found := _IBAN.match(text, last + 1)) and (end := _iban_end(text, found.start(1), found.end(1))):
                out.append((found.start(1), 4, end))
        elif kind == "secret":
            if at >= secret and (found := _SECRET.match(text, last + 1)) and random_looking(found[1]):
                secret = found.end()
                out.append((found.start(1), 7, secret))
        elif found := _ACCOUNT.match(text, last + 1):
            out.append((found.start(1), 5, found.end(1)))
    return sorted(out)


def found(docs: DataFrame) -> DataFrame:
    """Per document its spans: doc_id and spans, an array of kind, start and end in characters, the end exclusive.

    Null and empty texts have none. Rows are independent of each other, so
    repeated rows and missing ids need no care.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t.as_py() or "", automaton)] for t in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string, start:int, end:int>>")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found(table(spark, folder, "documents")).select("doc_id", *counts, F.sha2(listed(of(*KINDS[:4])).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
