r"""Personal data in texts: patterns propose, validators confirm, context weighs.

Regular expressions propose spans of each kind; digits counts, address ranges and the
Luhn and mod-97 checksums confirm them.  Words just before a span raise its score, and a
span counts from ``LEAST_SCORE`` on.  Kinds with a form of their own reach it without such
words.  Phone numbers written without a country code look like any other number, so they
count only after a word such as "phone".  Everything is a Spark column expression.

The patterns match possessively and begin only where a run of their first characters
begins (or the last match ended), so that very long runs take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import text_of
from tillslip.llm.spans import parts, placed

LEAST_SCORE = 0.5


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn checksum."""
    number = digits(match)
    doubled = lambda d: F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    total = F.aggregate(values, F.lit(0), lambda a, d: a + d)
    return F.when(F.length(number).between(13, 19), total % 10 == 0).otherwise(False)


def mod_97(match: Column) -> Column:
    """Whether an account number of 15 to 34 characters has the right check digits."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: (
        F.when(value(c) > 9, a * 100).otherwise(a * 10) + value(c)) % 97)
    return F.when(F.length(plain).between(15, 34), rest == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """``score`` is a confirmed span's score without any of the ``near`` words before it.

    A span that follows a text which matches ``barred`` is never one.
    """

    name: str
    pattern: str
    hint: str
    confirmed: object
    near: str
    score: float = 1.0
    barred: str | None = None

    def weigh(self, before: Column) -> Column:
        """The score of a confirmed span, given the characters before it."""
        score = F.lit(self.score) + F.when(F.lower(before).rlike(self.near), 0.4).otherwise(0.0)
        return score if self.barred is None else F.when(before.rlike(self.barred), 0.0).otherwise(score)


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", ".",
         lambda m: m.rlike(rf"^(?:(?:{_BYTE.replace('0*+', '0*')})(?:\.|\z)){{4}}\z"), "ip|host|server|address"),
    Kind("card", r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++", "", luhn, "card|visa|pay|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda m: F.length(digits(m)).between(9, 15), "tel|phone|call|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "", mod_97, "iban|account|bank|konto|cuenta|compte", 0.6),
    # An area code in brackets or with a leading zero; not the rest of a number that began with "+".
    Kind("local_phone", r"(?<![0-9A-Za-z+.)/-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}+)(?:[\x20/-]?[0-9]{2,5}+){1,4}+"
         r"(?![0-9A-Za-z@]|[\x20./-]?[0-9])",
         "", lambda m: F.length(digits(m)).between(7, 12), "tel|phone|call|mobile|fax", 0.3,
         r"\+[0-9][\x20().0-9-]*\z"),
)


def _found(text: Column, kind: Kind) -> Column:
    """The kind's confirmed spans, with start, end, text and score."""
    spans = F.when(text.contains(kind.hint), placed(parts(text, kind.pattern)))
    scored = F.transform(F.filter(spans, lambda s: kind.confirmed(s["match"])), lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"),
        (s["start"] + F.length(s["match"])).alias("end"), s["match"].alias("value"),
        kind.weigh(s["before"]).alias("score")))
    kept = F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    return F.coalesce(kept, F.expr("cast(array() as array<struct<kind:string,start:bigint,"
                                   "end:bigint,value:string,score:double>>)"))


def find_personal_data(docs: DataFrame, name: str = "personal_data") -> DataFrame:
    """The documents with an array of spans: kind, start, end (exclusive), value, score.

    Spans are in order of kind, then start, and count code points.  Null and empty texts
    have none.  A column already called ``name`` is replaced.
    """
    return docs.withColumn(name, F.concat(*(_found(text_of(), kind) for kind in KINDS)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, as in [EMAIL].

    Null texts stay null; all other columns stay as they are.
    """
    for kind in KINDS:
        text = F.col("text")
        is_one = lambda p: kind.confirmed(p["match"]) & (
            kind.weigh(F.right(p["before"], F.lit(40))) >= LEAST_SCORE)
        masked = F.array_join(F.transform(parts(text, kind.pattern), lambda p: F.concat(
            p["before"], F.when(p["match"].isNull(), "").when(
                is_one(p), f"[{kind.name.upper()}]").otherwise(p["match"]))), "")
        docs = docs.withColumn("text", F.when(
            text.contains(kind.hint) & text.rlike(kind.pattern), masked).otherwise(text))
    return docs
