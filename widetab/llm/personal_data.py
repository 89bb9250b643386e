"""Find personal data: patterns propose spans, checksums confirm them, words nearby adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.spans import summary
from widetab.llm.tables import read

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def _address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


#: Characters of an account number after its first four, and the countries that use so many.
IBAN_REST = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "AO CV GW LY MZ PT ST",
    22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}


def _iban_pattern() -> str:
    """Numbers with single spaces in them end where their country's do, as a word may follow; unbroken ones need no known country."""
    known = "|".join(rf"(?:{'|'.join(of.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}" for n, of in IBAN_REST.items())
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{known}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})(?![A-Za-z0-9])"


def _iban(match: Column) -> Column:
    """Without spaces, its first four characters moved to the end and letters read as 10 to 35, the number is 1 modulo 97."""
    match = F.translate(match, " ", "")
    moved = F.concat(F.substring(match, 5, 34), F.substring(match, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(moved.substr(i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(match)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is what a confirmed span starts with; one of ``words`` (a pattern) nearby adds ``raised``.

    Only texts that contain ``sign``, and a digit if ``digits`` is set, are searched for the pattern, so every match has
    to have them.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    words: str
    score: float = 0.6
    raised: float = 0.3
    sign: str = ""
    digits: bool = False


#: Repeats are possessive, and a match begins where a run of its characters does (or the last match ended):
#: that finds what the plain patterns find, in time that grows with the text and not with the square of a run.
#: What stands before a match is looked at after its first digit or letters, as most characters can't begin one.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None,
         "mail|contact|kontakt|contacto|correo|courriel", sign="@"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _address, r"\bip\b|host|server|address|login", sign=".", digits=True),
    Kind("card", r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9]){12,}+", _card, "card|visa|karte|carte|tarjeta|credit", digits=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, "phone|call|tel|mobile|fax", sign="+", digits=True),
    Kind("iban", _iban_pattern(), _iban, "iban|account|konto|compte|cuenta", digits=True),
    # three groups of digits are too common to count without a word that says what they are
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, r"\bssn\b|social security", 0.2, 0.6, sign="-", digits=True),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _proposed(text: Column, pattern: str, sign: str) -> Column:
    """All matches with their places: the pieces between matches and the matches add up to the text."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<start:long,end:long,match:string>>")

    def place(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    spans = F.aggregate(pieces, first, place, lambda seen: seen["spans"])
    return F.when(text.contains(sign) & text.rlike(pattern), F.filter(spans, lambda s: s["match"].isNotNull())).otherwise(none)


def _found(text: Column, kind: Kind) -> Column:
    confirmed = _proposed(text, kind.pattern, kind.sign)
    if kind.confirm:
        confirmed = F.filter(confirmed, lambda s: kind.confirm(s["match"]))

    def scored(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = text.substr((begin + 1).cast("int"), (s["start"] - begin).cast("int"))
        after = text.substr((s["end"] + 1).cast("int"), F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat_ws(" ", before, after)).rlike(kind.words)
        score = F.lit(kind.score) + F.when(near, kind.raised).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    return F.transform(confirmed, scored)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = KINDS,
                       least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per document: its id and ``found``, an array of (kind, start, end, score).

    Spans are in the order of ``kinds``, then of their start; offsets are code points, ends exclusive. A span whose
    score stays below ``least_score`` is left out. A NULL or empty text has none, and repeated rows are answered one
    by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    at = F.lit(0).cast("long")
    none = F.array_repeat(F.struct(F.lit("").alias("kind"), at.alias("start"), at.alias("end"), F.lit(0.0).alias("score")), 0)
    parts = []
    for digits, some in groupby(kinds, lambda k: k.digits):
        found = F.concat(*[_found(text, k) for k in some])
        # a text without digits is read once here, and not once for each kind
        parts.append(F.when(text.rlike("[0-9]"), found).otherwise(none) if digits else found)
    spans = F.concat(*parts)
    return docs.select(F.col(id_col), F.filter(spans, lambda s: s["score"] >= least_score).alias("found"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the general kinds, a digest of their spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    return found.select("doc_id", *summary(F.col("found"), BASE_KINDS), F.transform("found", lambda s: s["score"]).alias("scores"))
