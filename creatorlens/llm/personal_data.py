"""Personal data and secrets in texts: found by patterns, confirmed by checks, weighed by the words around.

A pattern proposes spans. For some kinds a check must confirm them: Luhn's for card numbers, mod 97 for account numbers
(IBAN), and the range of an address's parts. Then the span has a score, which words shortly before it may raise.
Spans of ``THRESHOLD`` or more count. Matches of a kind don't overlap; a match that fails isn't tried again at
another place within it.

Patterns take each run of characters at once and start only where a run starts, so that time stays in proportion to
the text. Null texts have no spans. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
#: Characters before a span in which context words count.
CONTEXT = 40


class Kind(NamedTuple):
    pattern: str
    check: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None


#: Matches whose spans are gathered at a time.
_CHUNK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether the account number, its first four characters moved to the end and letters as 10 to 35, leaves 1."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4)), "")
    letter = lambda c: F.ascii(c) - 55
    step = lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + letter(c)) % 97)
    return F.aggregate(F.array_remove(moved, ""), F.lit(0), step) == 1


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda match: F.lit(True)
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda match: match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    ),
    "card": Kind(
        r"[0-9](?:[\x20-]?[0-9])++", lambda match: F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    ),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(8, 15)),
    "iban": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod_97, 0.8),
    "access_key": Kind(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", lambda match: F.lit(True), 0.8),
    "secret": Kind(
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        0.2,
        r"(?i)(?:password|passwd|token|secret|api[ _-]?key)\W*$",
    ),
}
#: What every match of a kind holds, to pass over texts quickly.
_HOLDS = {"email": "@", "phone": "+", "access_key": "AKIA"}


def _parts(text: str, name: str) -> Column:
    """The text cut at each match: what stands before it, the match (null behind the last) and whether it counts."""
    kind = KINDS[name]
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def judge(before: Column, match: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            near = F.substring(before, F.greatest(F.length(before) - CONTEXT, F.lit(0)) + 1, F.lit(CONTEXT))
            score = score + F.when(near.rlike(kind.context), 0.6).otherwise(0.0)
        counts = F.coalesce(match.isNotNull() & kind.check(match) & (score >= THRESHOLD), F.lit(False))
        return F.struct(before.alias("before"), match.alias("match"), counts.alias("counts"))

    cut = F.zip_with(F.split(text, kind.pattern, -1), matches, judge)
    found = F.col(text).contains(_HOLDS[name]) if name in _HOLDS else F.lit(True)
    return F.when(found & F.col(text).rlike(kind.pattern), cut)


def _spans(parts: str) -> Column:
    """``start`` and ``end`` (exclusive) of the matches that count, in characters from 0."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(total: Column, part: Column) -> Column:
        start = total["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["counts"], F.concat(total["spans"], span)).otherwise(total["spans"]).alias("spans"))

    # Adding to a list copies it, so spans are gathered in short lists first.
    def add_chunk(total: Column, chunk: Column) -> Column:
        own = F.aggregate(F.slice(parts, chunk * _CHUNK + 1, _CHUNK), F.struct(total["at"].alias("at"), none.alias("spans")), add)
        return F.struct(own["at"].alias("at"), F.concat(total["lists"], F.array(own["spans"])).alias("lists"))

    chunks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _CHUNK).cast("int"))
    lists = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("lists")), add_chunk)
    return F.coalesce(F.when(F.size(parts) > 0, F.flatten(lists["lists"])), none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, a struct that has an array of ``start`` and ``end`` for each kind."""
    own = docs.columns
    rows = docs.select(F.struct(*own).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("row", *(_parts("text", name).alias(name) for name in KINDS))
    return rows.select(*(F.col(f"row.`{c}`") for c in own if c != "spans"), F.struct(*(_spans(name).alias(name) for name in KINDS)).alias("spans"))


def _masked(parts: str, mask: str) -> Column:
    """The text again, with ``mask`` for each match that counts."""
    kept = lambda part: F.coalesce(part["match"], F.lit(""))
    return F.array_join(
        F.transform(parts, lambda part: F.concat(part["before"], F.when(part["counts"], mask).otherwise(kept(part)))), ""
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``<kind>`` in place of each span. Kinds are replaced one after the other, longer forms first."""
    own = docs.columns
    rows = docs.select(F.struct(*own).alias("row"), F.col(text).alias("text"))
    for name in ("email", "iban", "phone", "card", "ip", "access_key", "secret"):
        rows = rows.withColumn("parts", _parts("text", name)).select(
            "row", F.when(F.col("parts").isNull(), F.col("text")).otherwise(_masked("parts", f"<{name}>")).alias("text")
        )
    return rows.select(*(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in own))
