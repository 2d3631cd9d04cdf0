"""Secrets in texts: fixed patterns, and strings that are built like credentials.

Three patterns find assignments of a password or token, access keys and long hexadecimal
strings. In addition every long run of credential characters is a candidate; two
probabilistic automata, inferred from labelled credentials and from labelled ordinary
strings, tell how likely each format is to produce it.
"""

from __future__ import annotations

import random
import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.llm.automata import Automaton, infer
from brainframe.sources.tables import table_path

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Shorter strings say too little to be told by their format; the shortest known one has 20.
FORMAT_LEAST = 20
# Access keys and hexadecimal strings lie inside such runs.
RUN = re.compile(r"[A-Za-z0-9+/_=.-]{%d,}" % FORMAT_LEAST)
KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind:string,start:int,end:int>>"
REPLACEMENT = "[SECRET]"

LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALNUM = LETTERS + LETTERS.upper() + "0123456789"
# Public credential formats: fixed parts, and (alphabet, length) for random parts.
CREDENTIAL_FORMATS = {
    "access key": ["AKIA", (LETTERS.upper() + "234567", 16)],
    "secret key": [(ALNUM + "+/", 40)],
    "repository token": ["ghp_", (ALNUM, 36)],
    "project token": ["glpat-", (ALNUM + "-_", 20)],
    "chat token": ["xoxb-", ("0123456789", 12), "-", ("0123456789", 12), "-", (ALNUM, 24)],
    "map key": ["AIza", (ALNUM + "-_", 35)],
    "payment key": ["sk_live_", (ALNUM, 24)],
    "package token": ["npm_", (ALNUM, 36)],
    "mail key": ["SG.", (ALNUM + "-_", 22), ".", (ALNUM + "-_", 43)],
    "web token": ["eyJ", (ALNUM, 33), ".eyJ", (ALNUM + "-_", 60), ".", (ALNUM + "-_", 43)],
    "hexadecimal": [("0123456789abcdef", 40)],
}
SAMPLES = 60  # strings of each format that the automata learn from
MARGIN = 3.0  # log likelihood ratio from which a candidate counts as a credential


def labelled_credentials(samples: int = SAMPLES, seed: int = 1) -> list[str]:
    """Made-up credentials of every format."""
    rng = random.Random(seed)
    return ["".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=p[1])) for p in parts)
            for parts in CREDENTIAL_FORMATS.values() for _ in range(samples)]


def labelled_ordinary(samples: int = SAMPLES, seed: int = 2) -> list[str]:
    """Made-up strings of the same characters that are no secrets: names, paths, dates, numbers."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice("bcdfghlmnprstvw") + rng.choice("aeiou") + rng.choice(["", "n", "r", "s"])
                       for _ in range(rng.randint(1, 4)))

    def number() -> str:
        return str(rng.randint(0, 10 ** rng.randint(1, 4)))

    makers = [
        lambda: "_".join(word() for _ in range(rng.randint(3, 6))),
        lambda: "_".join(word() for _ in range(rng.randint(3, 5))).upper(),
        lambda: "-".join([*(word() for _ in range(rng.randint(3, 6))), number()]),
        lambda: "/".join([*(word() for _ in range(rng.randint(3, 6))), word() + number() + ".html"]),
        lambda: "/".join(["www." + word() + ".com", number(), number(), word() + "-" + word()]),
        lambda: "".join(word().capitalize() for _ in range(rng.randint(4, 7))),
        lambda: "".join(word() for _ in range(rng.randint(5, 9))),
        lambda: f"20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{word()}-{word()}-{word()}",
        lambda: word() + "." + word() + "-" + ".".join(number() for _ in range(3)) + "-" + word() + ".tar.gz",
        lambda: "".join(rng.choices("0123456789", k=rng.randint(20, 30))),
        lambda: rng.choice("-=_.") * rng.randint(20, 60),
        lambda: ".".join([*(word() for _ in range(4)), word().capitalize() + word().capitalize()]),
    ]
    return [make() for make in makers for _ in range(samples)]


def symbols(text: str) -> str:
    """Characters as classes: digits, a-f, other small letters, capitals; marks stay as they are."""
    return text.translate(CLASSES)


CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                         **dict.fromkeys(LETTERS[6:], "g"), **dict.fromkeys(LETTERS.upper(), "A")})


@cache
def automata() -> tuple[Automaton, Automaton]:
    """The automata of credentials and of ordinary strings."""
    return tuple(infer(map(symbols, strings)) for strings in (labelled_credentials(), labelled_ordinary()))


def credential_score(text: str) -> float:
    """How much likelier the credential automaton makes a string, as a log ratio."""
    secret, ordinary = automata()
    return secret.log_likelihood(symbols(text)) - ordinary.log_likelihood(symbols(text))


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in a whole text, by start and then kind.

    Positions count code points, ends are exclusive. Spans of the patterns may overlap;
    a span of kind ``format`` overlaps none of them.
    """
    if not text:
        return []
    found = []
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    runs = [m.span() for m in RUN.finditer(text)]
    for start, end in runs:
        found += [("access", *m.span()) for m in ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
    taken = sorted((start, end) for _, start, end in found)
    at = reach = 0
    for start, end in runs:
        # Both lists are in order, so one walk along them finds which runs a span touches.
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            start, end = start + len(text[start:end]) - len(text[start:end].lstrip("=.-")), end
            end -= len(text[start:end]) - len(text[start:end].rstrip(".-"))
            if end > start and credential_score(text[start:end]) >= MARGIN:
                found.append(("format", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """The secrets of a text column as an array of ``(kind, start, end)``; none in a null text."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)] for t in texts])

    return spans(text)


def redact(text: str | None) -> str | None:
    """A text with every secret replaced by a mark."""
    if text is None:
        return None
    out, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with secrets in the text replaced; all rows stay. A null text stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return documents.withColumn(text_column, redacted(text_column))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, with a digest of the pattern matches."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = documents.select("doc_id", find_secrets(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda s: s.kind != "format")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
