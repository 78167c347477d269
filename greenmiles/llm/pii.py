"""Personal data in text by anchor expansion.

An Aho-Corasick automaton finds anchors: at-signs, URL schemes, digits and
words that announce an account number.  From each anchor a small parser reads
outwards to the boundaries of the value and checks it: the dotted domain of an
e-mail address, the range of the parts of an IP address, the check digits of a
card or an IBAN, the number of digits of a phone number or of a plain account
number after its cue.  Text without anchors is never parsed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

#: Kinds with a fixed definition, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found through cues; what is wholly a value of a kind above is no account.
CUED_KINDS = ("account", "login")
KINDS = BASE_KINDS + CUED_KINDS
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SCHEMES = ("://",)
#: Characters of an IBAN by its country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = re.compile(r"[0-9+.() -]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}")
_AFTER_CUE = re.compile(r"(?:[\s.:#=()-]|n[or°º]|num(?:ber|mer|ero)?|n[uú]m[eé]ro|is|iban)*", re.IGNORECASE)
#: Digits that are not the start of a word or an amount.
_RUN = r"[0-9]++(?![^\W_]|[.,][0-9])"
#: A French account with its bank and key, a long number, or groups of digits.
_ACCOUNT = re.compile(rf"[0-9]{{5}} ?[0-9]{{5}} ?[0-9A-Z]{{11}} ?[0-9]{{2}}(?![^\W_])"
                      rf"|(?=[0-9]{{7}}){_RUN}(?:[/-]{_RUN})*|{_RUN}(?:[ /-]{_RUN})*")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([/-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9/-])|[0-9]{1,2}([/-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9/-])")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("@", "@"), ("0", "0123456789"), ("account", ACCOUNT_CUES), ("scheme", SCHEMES)):
        for cue in cues:
            found.add_word(cue, kind)
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _email(text: str, at: int, free: int) -> Span | None:
    """The address around an at-sign; ``free`` is where the previous one ended."""
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return ("email", start, domain.end()) if start < at and domain else None


def _numbers(text: str, start: int, end: int) -> list[Span]:
    """IP addresses, cards and phone numbers in a stretch of digits and their punctuation."""
    found = []
    for m in _IP.finditer(text, start, end):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text, start, end):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text, start, end):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _iban(text: str, start: int) -> Span | None:
    """The IBAN that starts here, if its check digits fit.

    Its country tells where it ends; that of an unknown country ends before a blank or mark.
    """
    m = _IBAN.match(text, start)
    if not m:
        return None
    length = IBAN_LENGTHS.get(m[0][:2])
    for end in range(m.end(), start + 14, -1):
        plain = re.sub("[ -]", "", text[start:end])
        ends = len(plain) == length if length else not text[end:end + 1].isalnum()
        if ends and text[end - 1] not in " -" and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return "account", start, end
    return None


def _account(text: str, start: int) -> Span | None:
    """An account number that starts here, after its cue: an IBAN, or 6 to 24 digits that are no date."""
    m = _ACCOUNT.match(text, start)
    if m and 6 <= sum(map(str.isalnum, m[0])) <= 24 and not _DATE.match(text, start):
        return "account", start, m.end()
    return _iban(text, start)


def find_personal_data(text: str | None) -> list[Span]:
    """All (kind, start, end) in code points, end exclusive, by kind and start.

    Values of one kind don't overlap; a phone number may also be counted as
    another kind.  Null and empty texts hold none.
    """
    if not text:
        return []
    found: list[Span] = []
    address_end = number_end = cue_end = 0
    lowered = text.lower() if text.isascii() else "".join(c.lower() if c.isascii() else c for c in text)
    for last, kind in _anchors().iter(lowered):
        span = None
        if kind == "@":
            span = _email(text, last, address_end)
            address_end = span[2] if span else address_end
        elif kind == "0":
            if last >= number_end:
                start = last
                while start > number_end and text[start - 1] in "+.() -":
                    start -= 1
                number_end = _NUMERIC.match(text, last).end()
                found.extend(_numbers(text, start, number_end))
        elif kind == "account":
            if last >= cue_end:  # else the cue before it has led to the same place
                cue_end = _AFTER_CUE.match(text, last + 1).end()
                span = _account(text, cue_end)
        else:
            m = _LOGIN.match(text, last + 1)
            span = ("login", m.start(), m.end()) if m else None
        if span:
            found.append(span)
    base = [s for s in found if s[0] in BASE_KINDS]
    found = [s for s in found if s[0] != "account" or not any(b[1] <= s[1] and s[2] <= b[2] for b in base)]
    return sorted(set(found), key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """The text with each value replaced by its kind in angle brackets.

    Overlapping values are replaced together, under the kind of the first.
    """
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(find_personal_data(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


@F.pandas_udf(ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(t)])


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def personal_data(text: Column | str) -> Column:
    """Column with the spans of all personal data, an empty array for none."""
    return _spans(text)


def redacted(text: Column | str) -> Column:
    """Column with the text without its personal data; null stays null."""
    return _redacted(text)
