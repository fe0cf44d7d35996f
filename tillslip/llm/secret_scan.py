r"""Credentials in texts, by known forms and by tests for randomness.

Three patterns find assignments, access keys and long hexadecimal runs.  Any other long
run of letters and digits is read in the narrowest encoding that holds it (hexadecimal,
base 32 or base 64) and tested for even use of the alphabet (chi-squared), for the number
of runs above and below the middle, and for correlation between neighbours.

The tests give each run the probability that random characters depart as far from what is
expected.  Runs with small ones are set aside as ordinary text, the others are reported.  How
small depends on the corpus: among many keys some look uneven by chance, so the
Benjamini-Hochberg rule sets the limit at which at most ``FALSE_SHARE`` of the runs set aside
are expected to be random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import new_name, text_of
from tillslip.llm.spans import named, parts, placed

PATTERNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
#: The value of an assignment must have this many characters.
SHORTEST_VALUE = 6
#: An equals sign may stand before a run, as in NAME=value, and pads its end.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+"
#: Encodings by name, narrowest first, with their alphabets.
ENCODINGS = {
    "base16": "0123456789abcdef",
    "base16_upper": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
FALSE_SHARE = 0.001
#: Departures are counted in steps of this size, and those over the last step as one.
STEP, LAST_STEP = 0.05, 3000


def _statistics(codes: Column, size: int) -> Column:
    """Sums over the codes that the three tests need, gathered in one pass."""
    start = F.expr("named_struct('n', 0D, 'b0', 0D, 'b1', 0D, 'b2', 0D, 'b3', 0D, 'high', 0D, "
                   "'runs', 0D, 'sum', 0D, 'squares', 0D, 'products', 0D, 'last', -1D)")

    def step(s: Column, code: Column) -> Column:
        x = code.cast("double")
        band = F.floor(x * 4 / size)
        new_run = (s["last"] < 0) | ((s["last"] * 2 >= size) != (x * 2 >= size))
        one = lambda condition: F.when(condition, 1.0).otherwise(0.0)
        return F.struct(
            (s["n"] + 1).alias("n"), *((s[f"b{i}"] + one(band == i)).alias(f"b{i}") for i in range(4)),
            (s["high"] + one(x * 2 >= size)).alias("high"), (s["runs"] + one(new_run)).alias("runs"),
            (s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"),
            (s["products"] + F.when(s["last"] < 0, 0.0).otherwise(s["last"] * x)).alias("products"),
            x.alias("last"))

    return F.aggregate(codes, start, step)


def _departure(s: Column) -> Column:
    """Squared standard scores of the three tests, added up."""
    n = s["n"]
    chi = sum((s[f"b{i}"] * s[f"b{i}"] for i in range(4)), F.lit(0.0)) * 4 / n - n
    # The cube root of a chi-squared value over its degrees of freedom is nearly normal.
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5
    expected = 2 * s["high"] * (n - s["high"]) / n + 1
    spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.05))
    mean = s["sum"] / n
    variance = F.greatest(s["squares"] / n - mean * mean, F.lit(0.05))
    correlation = (s["products"] / (n - 1) - mean * mean) / variance
    return (F.pow(F.greatest(uneven, F.lit(0.0)), F.lit(2)) + F.pow(s["runs"] - expected, F.lit(2)) / spread
            + correlation * correlation * n)


def _departure_in(run: Column, alphabet: str) -> Column:
    """How far a match departs from random characters of the alphabet."""
    codes = F.transform(F.split(F.rtrim(run["match"], F.lit("=")), ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return _departure(_statistics(codes, len(alphabet)))


def _long_runs(text: Column) -> dict[str, Column]:
    """Long runs that hold a digit and a letter, by their narrowest encoding."""
    left, found = F.filter(placed(parts(text, CANDIDATE)), lambda s: s["match"].rlike("[0-9]")
                           & s["match"].rlike("[A-Za-z]")), {}
    for name, alphabet in ENCODINGS.items():
        written = rf"^[{alphabet}]+=*\z"
        found[name] = F.filter(left, lambda s: s["match"].rlike(written))
        left = F.filter(left, lambda s: ~s["match"].rlike(written))
    return found


def _random_runs(text: Column, limit: float) -> Column:
    """Long runs that depart from random characters by less than the limit, with their encoding."""
    return F.concat(*(named(F.filter(runs, lambda s: _departure_in(s, ENCODINGS[name]) < limit), name)
                      for name, runs in _long_runs(text).items()))


def _chance(departure: float) -> float:
    """The share of random runs that depart at least so far: chi-squared, three degrees of freedom."""
    return math.erfc(math.sqrt(departure / 2)) + math.sqrt(2 * departure / math.pi) * math.exp(-departure / 2)


def ordinary_from(docs: DataFrame) -> float:
    """The departure from which long runs count as ordinary text in these documents.

    Counts the departures of all long runs in steps: a few thousand numbers.
    """
    departures = F.concat(*(F.transform(runs, lambda s: _departure_in(s, ENCODINGS[name]))
                            for name, runs in _long_runs(text_of()).items()))
    counts = {row.step: row["count"] for row in docs.where(text_of().rlike(CANDIDATE)).select(
        F.explode(departures).alias("departure")).groupBy(F.least(
            F.floor(F.col("departure") / STEP), F.lit(LAST_STEP)).alias("step")).count().collect()}
    limit, so_far, total = math.inf, 0, sum(counts.values())
    for step in sorted(counts, reverse=True):
        so_far += counts[step]
        if _chance(step * STEP) * total <= FALSE_SHARE * so_far:
            limit = step * STEP
    return limit


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """The documents with an array of spans: kind, start, end (exclusive), value.

    Spans are in order of start, then kind, and count code points.  Random-looking runs
    that overlap a span of a known form are left out.  Null and empty texts have none.
    A column already called ``name`` is replaced.
    """
    limit = ordinary_from(docs)
    text = text_of()
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,value:string>>)")
    known = []
    for kind, pattern in PATTERNS.items():
        spans = placed(parts(text, pattern))
        if kind == "assign":
            value = r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)\z"
            spans = F.filter(spans, lambda s: F.length(
                F.regexp_extract(s["match"], value, 1)) >= SHORTEST_VALUE)
        known.append(F.coalesce(F.when(text.rlike(pattern), named(spans, kind)), none))
    random = F.coalesce(F.when(text.rlike(CANDIDATE), _random_runs(text, limit)), none)
    order = F.create_map(*(F.lit(x) for i, k in enumerate([*PATTERNS, *ENCODINGS]) for x in (k, i)))
    formed, runs = new_name(docs, "known_spans"), new_name(docs, "random_spans")
    docs = docs.withColumn(formed, F.concat(*known)).withColumn(runs, random)
    apart = F.filter(runs, lambda r: ~F.exists(
        formed, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    keyed = F.transform(F.concat(formed, apart), lambda s: F.struct(
        s["start"].alias("at"), F.element_at(order, s["kind"]).alias("rank"), s.alias("span")))
    return docs.withColumn(name, F.transform(F.array_sort(keyed), lambda s: s["span"])).drop(formed, runs)
