"""Find personal data in texts, also where it is written to escape a plain search.

A text is searched twice: as it stands, and after transducers have undone the
common disguises: letters of other scripts that look Latin, digits and signs
in other widths or scripts, characters without width, digits spelled as words,
and "at", "dot" and "plus" in place of their signs.  Each step notes which source
characters every character of its output stands for, so that what is found in
the plain form is reported where it stands in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<kind:string,start:long,end:long,plain:boolean>>"

# Lower-case letters of the Cyrillic and Greek scripts, and Latin ones without a dot or with a bar, that look like Latin letters.
LOOK_ALIKE = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y",
              "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u", "χ": "x", "ϲ": "c", "ϳ": "j", "ı": "i", "ɡ": "g", "ɑ": "a",
              "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
              "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X"}
SIGNS = {"․": ".", "。": ".", "·": ".", "•": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", " ": " ", " ": " ", " ": " ", " ": " "}
WITHOUT_WIDTH = "­​‌‍⁠﻿"
# English, German, French and Spanish words for 0 to 9.
SPELLED = {"0": "zero oh null zéro cero", "1": "one eins un uno", "2": "two zwei deux dos", "3": "three drei trois tres", "4": "four vier quatre cuatro",
           "5": "five fünf cinq cinco", "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho", "9": "nine neun neuf nueve"}
# Endings that make "name at place dot ending" an address, when no brackets mark the words.
ENDINGS = "com org net edu gov info biz io co me app dev eu uk us ca au de at ch fr es it nl be example test"


def _plain_characters() -> dict[int, str]:
    """Every character that one ASCII letter, digit or sign stands for: decimal digits of all scripts, other widths and faces, and look-alikes."""
    table = {}
    for code in range(0x80, 0x1FC00):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        if digit is not None:
            table[code] = str(digit)
        elif unicodedata.decomposition(char).startswith(("<wide>", "<font>")):
            plain = unicodedata.normalize("NFKC", char)
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table | {ord(k): v for k, v in (LOOK_ALIKE | SIGNS).items()}


_PLAIN = _plain_characters()
_DIGIT = {word: digit for digit, words in SPELLED.items() for word in words.split()}
_WORD = "(?:" + "|".join(sorted(_DIGIT, key=len, reverse=True)) + ")"
_GAP = r"[\x20.,-]{1,3}"
_SPELLED_RUN = re.compile(rf"(?<!\w){_WORD}(?:{_GAP}{_WORD}){{2,}}+(?!\w)", re.I)
_SPELLED_WORD = re.compile(rf"({_WORD})(?:[\x20,-]{{1,3}}(?={_WORD}(?!\w)))?", re.I)  # points stay, as in IP addresses
_AT = r"[\[({<]\s{0,2}(?:at|ät|arroba|arobase|@)\s{0,2}[\])}>]|&#0*64;|&commat;"
_DOT = r"[\[({<]\s{0,2}(?:dot|punkt|point|punto|\.)\s{0,2}[\])}>]|&#0*46;|&period;"
_SAID_DOT = r"\s{1,2}dot\s{1,2}"
_LABEL = "[a-z0-9-]{1,63}"
_DISGUISE = re.compile(rf"(?P<at>\s{{0,2}}(?:{_AT})\s{{0,2}})|(?P<dot>\s{{0,2}}(?:{_DOT})\s{{0,2}}|(?<=\w){_SAID_DOT}(?=\w))|(?P<gone>[{WITHOUT_WIDTH}])|(?P<plus>(?<!\w)plus\s{{1,2}}(?=\(?[0-9]|{_WORD}{_GAP}{_WORD}))"
                       rf"|(?P<said>(?<=[\w.+-])\s{{1,2}}at\s{{1,2}}(?={_LABEL}(?:(?:\.|{_SAID_DOT}){_LABEL}){{0,3}}{_SAID_DOT}(?:{ENDINGS.replace(' ', '|')})(?![\w-])))", re.I)
# what any disguise has in it, for a quick search of many texts at once
_DISGUISED = rf"(?i)\b{_WORD}{_GAP}{_WORD}{_GAP}{_WORD}\b|{_AT}|{_DOT}|\sdot\s|\bplus\s{{1,2}}\(?[0-9]|[" + "".join(map(chr, sorted(_PLAIN))) + WITHOUT_WIDTH + "]"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def _emails(text: str):
    """Addresses from left to right; looking back from each sign keeps the time linear in the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each identifier that is written plainly."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class Transduced:
    """A text after some of its parts were replaced, and the source range behind each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.steps: list[tuple[list[int], list[int], list[int], list[int]]] = []

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put new strings in place of the given ranges, which ascend and don't overlap."""
        if not changes:
            return
        parts, at = [], 0
        for start, end, new in changes:
            parts += [self.text[at:start], new]
            at = end
        sizes = list(accumulate(map(len, parts)))  # where each part ends in the new text
        self.steps.append(([a for a, _, _ in changes], [b for _, b, _ in changes], sizes[::2], sizes[1::2]))
        self.text = "".join([*parts, self.text[at:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The range of source characters behind a range of the text."""
        for old_start, old_end, new_start, new_end in reversed(self.steps):
            first = bisect_right(new_end, start)  # the first change that ends behind the start
            last = bisect_right(new_start, end - 1) - 1  # the last change that begins before the end
            inside = first < len(new_start) and new_start[first] <= start
            begin = old_start[first] if inside else start + (old_end[first - 1] - new_end[first - 1] if first else 0)
            stop = old_end[last] if last >= 0 and end <= new_end[last] else end + (old_end[last] - new_end[last] if last >= 0 else 0)
            start, end = begin, stop
        return start, end


def _digits(match: re.Match) -> list[tuple[int, int, str]]:
    """A run of spelled digits as digits; what separates two of them goes."""
    return [(*m.span(), _DIGIT[m[1].lower()]) for m in _SPELLED_WORD.finditer(match.string, *match.span())]


def undisguised(text: str) -> Transduced | None:
    """The text in plain writing, or None if nothing in it is disguised."""
    out = Transduced(text if text.isascii() else text.translate(_PLAIN))  # one character for one
    signs = {"at": "@", "said": "@", "dot": ".", "plus": "+", "gone": ""}
    out.replace([(*m.span(), signs[m.lastgroup]) for m in _DISGUISE.finditer(out.text)])
    out.replace([change for m in _SPELLED_RUN.finditer(out.text) for change in _digits(m)])
    return out if out.text != text else None


def identifiers(text: str, disguised: bool = True) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is written plainly, for each identifier of a text, by start, then kind, then end.

    A disguised identifier counts if it reaches beyond the plain ones of its kind.  They are only looked for if the
    text may have some (``disguised``).
    """
    plain = plain_identifiers(text)
    found = [(*span, True) for span in plain]
    clear = undisguised(text) if disguised else None
    if clear is not None:
        taken = {kind: sorted(s[1:] for s in plain if s[0] == kind) for kind in KINDS}
        for kind, start, end in plain_identifiers(clear.text):
            start, end = clear.source(start, end)
            at = bisect_right(taken[kind], (start, len(text))) - 1
            if at < 0 or taken[kind][at][1] < end:
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``found`` to each row: kind, start and end (in code points, end exclusive) of personal data, and whether it is written plainly.

    Kinds are ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits with a right check digit) and ``phone``
    (a plus sign and 9 to 15 digits).  Spans are ordered by start, then kind, then end.  Null and empty texts have
    none.  The whole text is searched, in time that grows in proportion to its length.  A column ``found`` is replaced.
    """
    docs = docs.drop(*({"found"} - {text_column}))
    names = docs.columns
    fields = ("kind", "start", "end", "plain")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def search(batches):
        for batch in batches:
            for part in text_slices(batch, text_column):
                texts = part.column(text_column)
                maybe = pc.match_substring_regex(texts, _DISGUISED).to_pylist()
                found = [[dict(zip(fields, span, strict=True)) for span in identifiers(text, m)] if text else [] for text, m in zip(texts.to_pylist(), maybe, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], [*names, "found"])

    return docs.mapInArrow(search, docs.withColumn("found", F.lit(None).cast(FOUND)).schema)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each identifier in the text replaced by its kind in brackets; overlapping ones become one."""
    found = find_personal_data(docs, text_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda a, x: F.when(x["end"] <= a["at"], a).when(x["start"] < a["at"], F.struct(a["done"].alias("done"), x["end"].alias("at"))).otherwise(F.struct(
        F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), (x["start"] - a["at"]).cast("int")), F.lit("["), x["kind"], F.lit("]")).alias("done"), x["end"].alias("at")))
    masked = F.aggregate("found", start, step, lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text_column, F.when(F.size("found") > 0, masked).otherwise(F.col(text_column))).drop("found")
