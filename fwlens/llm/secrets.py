"""Secrets in texts: known shapes, and literals assigned to sensitive names.

Three plain patterns find keyword assignments, access keys and long
hexadecimal strings. On top of them, a small lexer reads assignments as they
stand in source code and configuration files (``name = "literal"``,
``"name": "literal"``, ``name := other + "literal"``, ``name: type = "literal"``,
``table["name"] = "literal"``). It follows constants:
a name may stand for a literal given earlier, or for several joined ones. A
literal counts as a secret if a sensitive name gets it and it looks like a
key rather than a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.llm.storage import text_of

#: Kinds of finding, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

TERM = r"""(?:"[^"\n]*+"|'[^'\n]*+'|[A-Za-z0-9_][\w./+=@-]*+)"""
BLANKS = r"[\x20\t]*+"
#: Types of texts have no digits, which tells most of them from values: str, Optional[str], str | None, &'static str.
TYPE_NAME = r"[A-Za-z_][A-Za-z_.]*+"
TYPE = (
    rf"""&?(?:'[a-z]++\x20)?{TYPE_NAME}(?:[\[<][A-Za-z_.,|\x20\[\]<>]{{1,60}}[\]>])?\??"""
    rf"""(?:{BLANKS}\|{BLANKS}{TYPE_NAME})*+"""
)
#: A type and the equals sign after it; ``name: a=b`` without blanks or quotes is a name with the value a=b.
TYPED = rf""":{BLANKS}{TYPE}(?:[\x20\t]++=(?!=)|=(?={BLANKS}["']))"""
PAIR = re.compile(
    rf"""(?<![\w.-])(?P<quote>["']?)(?P<name>[A-Za-z_][\w.-]{{0,99}}+)(?P=quote){BLANKS}"""
    rf"""(?:(?P<subscript>\]){BLANKS}(?:{TYPED}|=(?![=>]))|{TYPED}|:=|=>|=(?!=)|:){BLANKS}"""
    rf"""(?P<value>{TERM}(?:{BLANKS}\+{BLANKS}{TERM})*+)"""
)
TERMS = re.compile(TERM)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: Parts of names that hold secrets, and how much each says.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "key": 1, "auth": 1, "private": 1, "access": 1, "api": 1, "signing": 1,
}
ENOUGH = 4


def name_score(name: str) -> int:
    """How sensitive a name is: the sum over its parts, whatever the style of writing."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PARTS.findall(name))


def literal_score(letters: Counter[str]) -> int:
    """0 to 3: whether a value with these characters looks random rather than like a word or a sentence."""
    size = letters.total()
    if size < 6 or " " in letters:
        return 0
    entropy = -sum(n / size * math.log2(n / size) for n in letters.values())
    return 1 + (entropy >= 3) + any(c.isdigit() for c in letters)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that sensitive names get, directly or through constants.

    A constant is kept as its parts, which are spans of literals or other
    constants' parts, and the counts of its characters. So joining constants
    over and over takes no more memory than the text that does it.
    """
    constants: dict[str, tuple[tuple, Counter[str]]] = {}
    found: set[tuple[int, int]] = set()
    resolved: dict[int, tuple] = {}
    for pair in PAIR.finditer(text):
        parts, letters = [], Counter()
        for term in TERMS.finditer(text, *pair.span("value")):
            word, start, end = term.group(), *term.span()
            if word[0] in "\"'":
                word, start, end = word[1:-1], start + 1, end - 1
            elif word in constants:
                part, own = constants[word]
                parts.append(part)
                letters.update(own)
                continue
            parts.append((start, end))
            letters.update(word)
        value = tuple(parts)
        if not pair["subscript"]:  # table[name] = ... leaves the constant called name as it is
            constants[pair["name"]] = value, letters
        sensitive = name_score(pair["name"])
        if sensitive >= 2 and sensitive + literal_score(letters) > ENOUGH:
            left = [value]
            while left:
                parts = left.pop()
                if id(parts) not in resolved:
                    resolved[id(parts)] = parts
                    found.update(part for part in parts if isinstance(part[0], int))
                    left.extend(part for part in parts if not isinstance(part[0], int))
    return sorted(span for span in found if span[0] < span[1])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Every finding as (kind, start, end) in characters, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = [(start, end) for _, start, end in found]
        found += [
            ("literal", start, end)
            for start, end in assigned_secrets(text)
            if not any(a <= start and end <= b for a, b in known)
        ]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets_in(text: Column) -> Column:
    """Array of (kind, start, end) for each text; empty for a null or empty text."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text)])

    return found.asNondeterministic()(text_of(text))


def find_in_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the findings in each text as the column ``secrets``, replacing one of that name."""
    return docs.withColumn("secrets", secrets_in(F.col("text")))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every finding replaced by ``mark``; findings that overlap become one."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(redact, na_action="ignore")

    return docs.withColumn("text", clean(F.col("text")))
