"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their scores.

E-mail addresses, IP addresses, payment cards and phone numbers are always
reported once their validator accepts them. Bank accounts (IBAN) must pass the
mod-97 check, and social security numbers, whose format is common in other
numbers, need a telling word just before them to reach the least score.

Everything is DataFrame functions. Spans are in characters, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.session import read_table

#: Characters before a span in which a context word counts.
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
#: Lengths are added up in blocks of this many, because Spark copies a growing list in every step.
BLOCK = 256
_SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def luhn(digits: Column) -> Column:
    """True if 19 or fewer ``digits`` have a valid check digit."""
    padded = F.lpad(digits, 19, "0")
    total = F.lit(0)
    for i in range(1, 20):
        digit = F.ascii(F.substring(padded, i, 1)) - 48
        total = total + (digit if i % 2 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """True if an IBAN (no spaces) has a valid check number."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def _digits(span: Column) -> Column:
    return F.translate(span, " +().-", "")


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes spans in texts that match ``hint``; ``valid`` confirms
    them; ``context`` before a span adds 0.3 to ``score``."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Possessive quantifiers and \G keep long runs of one character linear; they change no match.
BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda s: s.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.5, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++", lambda s: F.length(_digits(s)).between(13, 19) & luhn(_digits(s)), 0.6, "card|visa|credit|pay|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: F.length(_digits(s)).between(9, 15), 0.5, "phone|call|tel|mobile|fax"),
)
EXTRA_KINDS = (
    Kind("iban", "[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", lambda s: mod97(F.translate(s, " ", "")), 0.7, "iban|account|konto|bank"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda s: ~s.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"ssn|social security"),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(values: Column) -> Column:
    """For every element of a list of numbers, the sum up to it."""

    def sums(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<bigint>"), lambda done, v: F.concat(done, F.array(v + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    def last(block: Column) -> Column:
        return F.element_at(block, -1)

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)), lambda at: sums(F.slice(values, at, BLOCK)))
    return F.when(F.size(values) <= BLOCK, sums(values)).otherwise(
        _with(blocks, lambda b: F.flatten(F.zip_with(b, sums(F.transform(b, last)), lambda block, end: F.transform(block, lambda v: v + end - last(block)))))
    )


def spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in ``text``, in order."""
    none = F.array().cast(f"array<{_SPAN}>")
    # The pieces between the matches give their places and the words before them.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: (F.length(part["gap"]) + F.coalesce(F.length(part["found"]), F.lit(0))).cast("bigint"))
        return _with(sizes, lambda sizes: F.zip_with(parts, running_totals(sizes), lambda part, end: F.struct(part["gap"].alias("gap"), part["found"].alias("found"), end.alias("end"))))

    def span(part: Column) -> Column:
        near = F.lower(F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
        score = F.when(near, kind.score + 0.3).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), (part["end"] - F.length(part["found"])).alias("start"), part["end"].alias("end"), score.alias("score"))

    valid = F.filter(_with(parts, placed), lambda part: F.when(part["found"].isNotNull(), kind.valid(part["found"])).otherwise(False))
    return F.when(text.rlike(kind.hint), F.transform(valid, span)).otherwise(none)


def _joined(list_: Column) -> Column:
    return F.array_join(F.transform(list_, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the personal data in its text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns the counts
    of the base kinds, the SHA-256 of their spans (``kind:start:end``, by kind,
    then start), ``spans`` with the bank accounts and social security numbers
    after them, and ``found``, the same spans with their scores. Null and empty
    texts have none; repeated rows are searched and returned like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = docs.select("doc_id", *[spans(text, k).alias(f"_{k.name}") for k in (*BASE_KINDS, *EXTRA_KINDS)])
    base = F.concat(*[f"_{k.name}" for k in BASE_KINDS])
    extra = F.filter(F.concat(*[f"_{k.name}" for k in EXTRA_KINDS]), lambda s: s["score"] >= MIN_SCORE)
    return kinds.select(
        "doc_id",
        *[F.size(f"_{k.name}").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.concat(base, extra)).alias("spans"),
        F.concat(base, extra).alias("found"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
