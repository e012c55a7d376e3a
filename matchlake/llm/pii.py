"""Find personal data by expanding anchors.

One pass of an Aho-Corasick automaton finds the few places where personal data can be:
at-signs, URL schemes, digits, plus signs and words that announce an account number.
A small parser for each kind then expands the anchor to the span's borders and checks
it, so that the rest of the text is never matched against a pattern.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
#: Words that announce an account or identity number.
CUES = ("account", "konto", "compte", "cuenta", "iban", "passport", "ssn")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"']+")
ACCOUNT = re.compile(r"[\s:#.]*(?:(?:no|number|nr)[\s:#.]+)?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), *[(str(d), "digit") for d in range(10)],
                       *[(s, "url") for s in SCHEMES],
                       *[(form, "account") for cue in CUES for form in {cue, cue.upper(), cue.capitalize()}]]:
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``, by kind in KINDS order, then start.

    Matches of one kind do not overlap; a candidate that fails its check is skipped whole.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "digit"), 0)  # where the search for each kind goes on

    def take(kind: str, match: re.Match | None, good) -> None:
        if match:
            done[kind] = match.end()
            if good(match[0]):
                spans[kind].append(match.span())

    for last, (kind, length) in _anchors().iter(text):
        start = last + 1 - length
        if kind == "digit":
            if start >= done["digit"]:
                run = start + 1
                while run < len(text) and "0" <= text[run] <= "9":
                    run += 1
                done["digit"] = run  # later digits of this run can't start a match that the first doesn't
                if start >= done["ip"]:
                    take("ip", ADDRESS.match(text, start), lambda m: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.split(".")))
                if start >= done["card"]:
                    take("card", DIGITS.match(text, start), _is_card)
        elif kind == "phone":
            if start >= done["phone"]:
                take("phone", PHONE.match(text, start), lambda m: 8 <= sum("0" <= c <= "9" for c in m) <= 15)
        elif kind == "email":
            begin = start
            while begin > done["email"] and text[begin - 1] in LOCAL:
                begin -= 1
            if begin < start and (domain := DOMAIN.match(text, start + 1)):
                done["email"] = domain.end()
                spans["email"].append((begin, domain.end()))
        elif kind == "url":
            if start >= done["url"] and (rest := URL.match(text, last + 1)):
                done["url"] = rest.end()
                spans["url"].append((start, last + 1 + len(rest[0].rstrip(".,;:!?)"))))
        elif start >= done["account"] and (number := ACCOUNT.match(text, last + 1)):
            done["account"] = number.end()
            spans["account"].append(number.span(1))
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end) over each whole text.

    Positions count code points and the end is exclusive.  A null or empty text has no
    spans.  A column of ``docs`` named spans is replaced.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([
            [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "")] for text in texts
        ], kind)

    return docs.withColumn("spans", find("text"))
