"""Secret scans by assignment-aware lexing.

Fixed formats (an assignment to a telling name, an access key id, a long
hexadecimal value) are found by pattern. Beyond them, source code and
configuration are read as pairs of a name and a value. A name that stands for
an earlier literal passes it on, so a key defined as a constant and later used
as a password is found where it is written. Literals are scored by the names
they reach and by how random they look.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.assignments import TELLING, pairs
from quakelake.session import read_table

KINDS = ("assign", "access", "hex", "pair")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Parts of names that hold secrets, with their scores.
SENSITIVE = (
    (3, re.compile(r"password|passwd|passphrase|passcode|(?:^|_)pwd|pwd(?:_|$)|secrets?(?![a-z])|(?:api|private|access|signing|encryption)_?key")),
    (2, re.compile(r"tokens?(?![a-z])|credential|(?:^|_)auth(?:orization)?(?![a-z])")),
)
#: Texts without any of these hold no sensitive name.
_TELLING = re.compile(TELLING, re.IGNORECASE)
#: Where a value is filled in later: ``${NAME}``, ``{{ name }}``, ``<name>``, ``%NAME%``.
_PLACEHOLDER = re.compile(r"\$\{.*\}|\$\(.*\)|\$[A-Za-z_]+|\{.*\}|<.*>|%\w*%")
MIN_SCORE = 4

Span = tuple[int, int, int]


def fixed_formats(text: str) -> list[Span]:
    """Spans (start, index of the kind, end) of the three patterned kinds."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def randomness(literal: str) -> int:
    """0 to 2: how much the characters of ``literal`` look drawn at random."""
    n = len(literal)
    bits = -sum(k / n * math.log2(k / n) for k in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return int(bits >= 2.8 and kinds >= 2) + int(bits >= 3.5 and kinds >= 2)


def sensitivity(name: str) -> int:
    """0 to 3: how surely a variable or setting of this name holds a secret."""
    plain = re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    plain = re.sub("[^a-z0-9]+", "_", plain)
    return next((score for score, part in SENSITIVE if part.search(plain)), 0)


def assigned(text: str) -> list[Span]:
    """Literals of at least 8 characters whose names and randomness score ``MIN_SCORE`` or more.

    A setting may also name its value in an entry of its own: ``key="x" value="y"``.
    """
    if not _TELLING.search(text):
        return []
    constants: dict[str, tuple[int, int]] = {}
    scores: dict[str, int] = {}
    found, label = set(), ""
    for pair in pairs(text):
        name, span = pair.name, (pair.start, pair.end)
        if pair.reference or text[slice(*span)] in constants:
            span = constants.get(text[slice(*span)], (0, 0))
        if name in ("key", "name"):
            label = text[pair.start : pair.end]
        elif name == "value" and label:
            name, label = label, ""
        if span[1] - span[0] < 8:
            continue
        constants[name] = span
        if name not in scores:
            scores[name] = sensitivity(name)
        if scores[name]:
            literal = text[slice(*span)]
            if not re.search(r"\s", literal) and not _PLACEHOLDER.fullmatch(literal) and scores[name] + randomness(literal) >= MIN_SCORE:
                found.add((span[0], 3, span[1]))
    return sorted(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _outside(spans: list[Span], others: list[Span]) -> list[Span]:
    """The ``spans`` that lie inside none of ``others``; both are sorted by start."""
    kept, at, reached = [], 0, -1
    for span in spans:
        while at < len(others) and others[at][0] <= span[0]:
            reached, at = max(reached, others[at][2]), at + 1
        if span[2] > reached:
            kept.append(span)
    return kept


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the secrets in its text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns the counts
    of the patterned kinds, the SHA-256 of their spans (``kind:start:end`` in
    characters, by start) and ``spans``, the list of all, which adds ``pair`` for
    other literals found through their names. Null and empty texts have none;
    repeated rows are scanned and returned like any other.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = sorted(fixed_formats(text))
                new = _outside(assigned(text), base)
                counts = Counter(kind for _, kind, _ in base)
                rows.append((counts[0], counts[1], counts[2], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + new))))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
