"""Personal data in text: plain and disguised e-mail addresses, IP addresses, card and phone
numbers, reported as positions in the source text.

Plain spans come from the source text itself. For disguised ones a transducer rewrites the text
(look-alike characters, spelled digits, "(at)" and "dot") while it keeps, for every character it
writes, the source characters that it stands for; what the same detectors find in the rewritten
text is mapped back through those offsets.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int,disguised:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[+0-9][ ().0-9+-]*")
# Starting after a digit can only repeat a failure of the start of that run of digits.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of plain personal data, by start and kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, 0, m.end()))
        done = m.end() if m else at + 1
        at = text.find("@", done)
    for m in NUMERIC.finditer(text):
        run, base = m.group(), m.start()
        if len(run) < 7:
            continue
        if run.count(".") > 2:
            found += [(base + x.start(), 1, base + x.end()) for x in IP.finditer(run)
                      if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in x.group().split("."))]
        if len(run) > 13:
            for x in CARD.finditer(run):
                digits = NOT_DIGIT.sub("", x.group())
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((base + x.start(), 2, base + x.end()))
        if "+" in run:
            found += [(base + x.start(), 3, base + x.end()) for x in PHONE.finditer(run)
                      if 10 <= len(NOT_DIGIT.sub("", x.group())) <= 15]
    return sorted(found)


#: Letters of other alphabets that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵ", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXov"))
INVISIBLE = frozenset("­​‌‍⁠﻿")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_digit = "(?:" + "|".join(DIGIT_WORDS) + ")"
#: At least four spelled digits in a row, with an optional spelled plus sign and dots between.
SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_digit}(?:(?:[ ,-]+|[ ]+(?:dot|point)[ ]+){_digit}){{3,}}\b", re.I)
SPELLED_PART = re.compile(rf"{_digit}|plus|dot|point", re.I)
_gap = r"[ ]{0,2}"
AT = rf"(?:{_gap}[(\[{{<]{_gap}(?:at|@){_gap}[)\]}}>]{_gap}|[ ]{{1,2}}(?:at|@)[ ]{{1,2}}|@)"
DOT = rf"(?:{_gap}[(\[{{<]{_gap}(?:dot|\.){_gap}[)\]}}>]{_gap}|[ ]{{1,2}}dot[ ]{{1,2}}|\.)"
DISGUISED_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{{1,64}}(?:{DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,4}}{AT}"
    rf"[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{1,63}}){{1,6}}", re.I)
#: Last part of a host after a bare "at", which is also a common word: country codes and general endings.
TOP_LEVEL = frozenset("""
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi
gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw
ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng
ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn
so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws
ye yt za zm zw aero app asia biz blog cat club cloud com coop dev edu email example gov info int jobs mil mobi museum
name net online org page pro shop site store tech tel test travel wiki xyz""".split())
#: Words before "at" that lead to a place or a web site and name no mailbox.
NO_MAILBOX = frozenset("""
a an the i me us you him her it them is are was were be been and or but not here there look looks looked looking stare
stared staring found available online hosted published posted site website page pages more details visit live read
""".split())
#: Words that make "dot" a plain noun when they stand before or after it.
BEFORE_NOUN = frozenset("a an the this that each every any some no one my your his her its our their".split())
AFTER_NOUN = frozenset("""
on and of or that which with from for was were are has had will can near above below between under over where when while
then than but if into onto moves moved marks appears""".split())
ADDRESS_PART = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.I)
BRACKETED_DOT = re.compile(rf"(?<=[0-9]){_gap}[(\[{{]{_gap}(?:dot|\.){_gap}[)\]}}]{_gap}(?=[0-9])|(?<=[0-9]) dot (?=[0-9])", re.I)
BRACKETED = re.compile(rf"[(\[{{<]{_gap}(?:at|@|dot|\.)", re.I)
BARE_AT = re.compile(r"[ ](?:at|@)[ ]{1,2}[A-Za-z0-9-]{1,63}\.[A-Za-z0-9-]", re.I)
PAIR_OF_DIGITS = re.compile(rf"\b{_digit}(?:[ ,-]+|[ ]+(?:dot|point)[ ]+){_digit}")


@cache
def plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like or stands for, else ``c``; nothing if it is
    invisible."""
    if c < "­":
        return c
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if (d := unicodedata.digit(c, None)) is not None and c not in "²³¹":
        return str(d)
    flat = unicodedata.normalize("NFKC", c) if c > " " else c
    return flat if len(flat) == 1 and flat < "\u007f" else c


def may_be_disguised(text: str) -> bool:
    """Whether undoing disguises can change a text at all: true for every text that any of the
    patterns would rewrite. Nearly all texts fail these tests, which are cheaper."""
    low = text.lower()
    return (not text.isascii() and any(plain_character(c) != c for c in set(text))
            or " dot " in low or bool(BRACKETED.search(text) or BARE_AT.search(text) or PAIR_OF_DIGITS.search(low)))


def is_address(match: str) -> bool:
    """Whether what has the form of a disguised address is meant as one. A bracketed or joined at
    sign says so; a bare one needs a host that ends in letters, and the word "at" also needs
    words around it that do not read as a sentence."""
    if re.search(r"[(\[{<]\s*(?:at|@)|[^ ]@|@[^ ]", match, re.I):
        return True
    local, host = re.split(r"[ ]+(?:at|@)[ ]+", match, maxsplit=1, flags=re.I)
    *names, last = re.split(DOT, host, flags=re.I)
    if not re.fullmatch(r"[a-z]{2,}|xn--[a-z0-9-]+", last, re.I):
        return False
    if "@" in match:
        return True
    # "at home.It was": a sentence that begins without a blank before it.
    if local.lower() in NO_MAILBOX or host.endswith("." + last) and last.istitle() and not names[0].istitle():
        return False
    if last.lower() in TOP_LEVEL:
        return True
    spelled = not host.endswith("." + last)
    return spelled and names[-1].lower() not in BEFORE_NOUN and last.lower() not in AFTER_NOUN


class Rewritten:
    """A text with, for every character, the source span that it stands for."""

    def __init__(self, text: str):
        kept = [(p, i) for i, c in enumerate(text) if (p := plain_character(c))]
        self.text = "".join(p for p, _ in kept)
        self.starts = [i for _, i in kept]
        self.ends = [i + 1 for _, i in kept]

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put each (start, end, new text) in place; every new character stands for the whole
        of what it replaces."""
        text, starts, ends, at = [], [], [], 0
        for a, b, new in edits:
            text += [self.text[at:a], new]
            starts += self.starts[at:a] + [self.starts[a]] * len(new)
            ends += self.ends[at:a] + [self.ends[b - 1]] * len(new)
            at = b
        self.text = "".join([*text, self.text[at:]])
        self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in the source text of what shows once disguises are undone."""
    if not may_be_disguised(text):
        return []
    out = Rewritten(text)
    signs = {"plus": "+", "dot": ".", "point": "."}
    out.replace([(m.start(), m.end(), "".join(DIGIT_WORDS.get(w, signs.get(w, "")) for w in map(str.lower, SPELLED_PART.findall(m.group()))))
                 for m in SPELLED.finditer(out.text)])
    out.replace([(m.start(), m.end(), ".") for m in BRACKETED_DOT.finditer(out.text)])
    edits = []
    for m in DISGUISED_ADDRESS.finditer(out.text):
        if is_address(m.group()):
            edits += [(m.start() + p.start(), m.start() + p.end(), "@" if p.lastgroup == "at" else ".")
                      for p in ADDRESS_PART.finditer(m.group())]
    out.replace(edits)
    return [(out.starts[a], kind, out.ends[b - 1]) for a, kind, b in find_spans(out.text)]


def all_spans(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Plain spans, and disguised ones that overlap no plain span of their kind. Positions count
    code points; ends are exclusive. A null or empty text has none."""
    if not text:
        return []
    plain = find_spans(text)
    found = [(*s, False) for s in plain]
    # Spans of one kind never overlap, so the only one that can reach into a later span is the last
    # to begin before its end.
    starts, ends = ([[s[i] for s in plain if s[1] == k] for k in range(len(KINDS))] for i in (0, 2))
    for start, kind, end in find_disguised(text):
        before = bisect_left(starts[kind], end)
        if not before or ends[kind][before - 1] <= start:
            found.append((start, kind, end, True))
    return sorted(found)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in each text, by start and then kind (an index into ``KINDS``)."""
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end", "disguised"), s)) for s in all_spans(t)] for t in texts],
                         dtype=object)

    return find(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    of_kind = lambda k: F.size(F.filter(plain, lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))
