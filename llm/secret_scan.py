"""Finds credentials in text: known formats, and literals assigned to sensitive names.

Lines with an assignment are lexed into names, operators and literals.  A
literal is judged by the name it is assigned to, directly or through other
names, and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import annotate

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_LINE = re.compile(r"[^\n]+")
_LEXEME = re.compile(
    r"""(?P<quoted>"[^"]*"|'[^']*'|`[^`]*`)|(?P<assign>:=|=>|=(?!=)|:(?![:/]))|(?P<join>\+)|(?P<bare>[^\s"'`=:+,;(){}\[\]]+)|(?P<other>\S)"""
)
_NAME = re.compile(r"[A-Za-z_$][\w.$-]*")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_PLACEHOLDER = re.compile(r"example|changeme|your|dummy|placeholder|<.*>|\$\{|\{\{|\*{3}|x{4}", re.IGNORECASE)

#: How sensitive a name is by its parts.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.7, "key": 0.6, "salt": 0.6,
}


class Span(NamedTuple):
    """A finding: code points start to end (exclusive), and how likely it is a secret."""

    kind: str
    start: int
    end: int
    score: float


class _Literal(NamedTuple):
    text: str
    start: int
    quoted: bool


def name_sensitivity(name: str) -> float:
    """The most sensitive part of a name such as dbPassword or aws-secret_key."""
    return max((SENSITIVE_PARTS.get(part.lower(), 0.0) for part in _NAME_PART.findall(name)), default=0.0)


def randomness(text: str, quoted: bool) -> float:
    """0 for placeholders, prose and short literals, up to 1 for long random ones."""
    if len(text) < 8 or any(c.isspace() for c in text) or _PLACEHOLDER.search(text):
        return 0.0
    classes = sum(any(map(test, text)) for test in (str.isdigit, str.islower, str.isupper))
    if classes < 2 and not quoted:
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    return min(1.0, entropy / 3)


class _Value:
    """What an assignment gave to its names: literals, and the values of other names."""

    def __init__(self, sensitivity: float):
        self.sensitivity, self.literals, self.sources = sensitivity, [], []


def _assigned_literals(text: str) -> Iterator[tuple[_Literal, float]]:
    """Each assigned literal with the sensitivity of the names that get it, also through other names.

    In `name: type = literal` the literal belongs to name.  As the colon may also
    end a label or a condition, it belongs to the word before the equals sign too.
    """
    known: dict[str, _Value] = {}
    made: list[_Value] = []
    for line in _LINE.finditer(text):
        if "=" not in line.group() and ":" not in line.group():
            continue
        targets, before, value = [], "", None
        declared, depth = "", 0  # the name whose type may be under way, and the brackets open in it
        expects_value = after_quoted = False
        for lexeme in _LEXEME.finditer(text, line.start(), line.end()):
            kind, word = lexeme.lastgroup, lexeme.group()
            if kind == "assign":
                names = [name for name in dict.fromkeys((declared, before)) if name]
                targets, value, expects_value = names or targets, None, True
                declared, depth, before = before if word == ":" else "", 0, ""
            elif kind == "join":
                expects_value = value is not None
            elif kind in ("quoted", "bare"):
                inner = word[1:-1] if kind == "quoted" else word
                if not depth and (before and _NAME.fullmatch(inner) or kind == "quoted"):
                    declared = ""  # a value or several words, not a type
                if expects_value and targets:
                    source = known.get(word) if kind == "bare" else None
                    if value is None:
                        value = _Value(max(map(name_sensitivity, targets)))
                        made.append(value)
                        known.update(dict.fromkeys(targets, value))
                    if source:
                        value.sources.append(source)
                    else:
                        value.literals.append(_Literal(inner, lexeme.start() + (kind == "quoted"), kind == "quoted"))
                before, expects_value = inner if _NAME.fullmatch(inner) else "", False
            else:
                depth += (word == "[") - (word == "]")
                if not depth and word in ",;(){}":
                    declared = ""
                if word != "]" or not after_quoted:  # config["name"] = ... assigns to name
                    before = ""
                value = None
            after_quoted = kind == "quoted"
    # A value is made of earlier ones only, so going back passes each on once.
    for value in reversed(made):
        for source in value.sources:
            source.sensitivity = max(source.sensitivity, value.sensitivity)
        yield from ((literal, value.sensitivity) for literal in value.literals)


def find_spans(text: str, least_score: float = 0.5) -> list[Span]:
    """All findings in one text, by start and kind."""
    spans = set()
    if "=" in text or ":" in text:
        spans |= {Span("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6}
        for x, sensitivity in _assigned_literals(text):
            score = sensitivity * randomness(x.text, x.quoted) if sensitivity else 0.0
            if score and score >= least_score:
                spans.add(Span("literal", x.start, x.start + len(x.text), score))
    spans |= {Span("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)}
    spans |= {Span("hex", *m.span(), 1.0) for m in _HEX.finditer(text)}
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def scan_secrets(
    docs: DataFrame, text_col: str = "text", least_score: float = 0.5, keep: list[str] | None = None
) -> DataFrame:
    """Add secrets, an array of (kind, start, end, score), to every row.

    Whole texts are read, each on its own, so repeated rows get equal results.
    Null and empty texts hold no secrets.  Positions count code points.
    """

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [[s._asdict() for s in find_spans(t.as_py() or "", least_score)] for t in batch.column(text_col)]
        return [pa.array(found, _SPANS)]

    fields = "secrets array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    return annotate(docs, fields, scan, keep)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return scan_secrets(docs, keep=["doc_id"]).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
