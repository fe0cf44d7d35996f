"""Document fingerprints that tell how two versions differ.

Each paragraph of a text, that is each line, is hashed.  An invertible Bloom lookup table
adds every hash to three of its cells, which keep a count, the exclusive or of the hashes
and that of their check values.  Tables subtract: equal paragraphs cancel out, and a cell
left with a single hash gives it away.  Taking such hashes out of their other cells frees
more, until all differing paragraphs are known.  Where this gets stuck, larger tables are
tried, each with other cells for the same hashes.  The few that no table gives away are
counted one by one.

Long texts spread their hashes over many small tables, so the work grows with the text's
length.  A table of one text's hashes counted up and another's counted down is the
difference of the two texts' tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.llm.common import digest, let, text_of

#: About how many hashes, of both texts together, share a table.
LOAD = 6
#: Cells in each of a table's three rows, from one try to the next.
WIDTHS = (4, 8, 16, 32, 64, 128)
#: Rounds of taking out hashes before a larger table is tried.
ROUNDS = 5
LEAST_ID = -(2**63)


def paragraphs(text: Column) -> Column:
    """Distinct hashes of the text's paragraphs."""
    return F.array_distinct(F.transform(
        F.filter(F.split(text, "\n"), lambda p: p != ""), lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1))


def _cells(key: Column, width: Column) -> Column:
    """The key's cell in each of the three rows.

    Each width but the first hashes the key anew, so that keys which share all cells of one
    table part in the next.
    """
    return let(F.when(width == WIDTHS[0], key).otherwise(F.xxhash64(key, width)), lambda bits: F.array(
        *(F.pmod(F.shiftright(bits, 3 + 19 * row), width) + row * width for row in range(3))))


def table(signed: Column, width: Column) -> Column:
    """The cells for an array of (key, sign)."""
    placed = F.transform(signed, lambda s: F.struct(
        s["key"].alias("key"), s["sign"].alias("sign"), _check(s["key"]).alias("check"),
        _cells(s["key"], width).alias("cells")))
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"),
                     F.lit(0).cast("long").alias("check"))
    add = lambda cell, s: F.struct((cell["n"] + s["sign"]).alias("n"),
                                   cell["key"].bitwiseXOR(s["key"]).alias("key"),
                                   cell["check"].bitwiseXOR(s["check"]).alias("check"))
    return let(placed, lambda rows: F.transform(
        F.sequence(F.lit(0).cast("long"), width * 3 - 1), lambda number: F.aggregate(
            F.filter(rows, lambda s: F.array_contains(s["cells"], number)), empty, add)))


def peeled(cells: Column, width: Column) -> Column:
    """How many hashes the table gives away; null if some stay hidden."""
    pure = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    subtract = lambda c, one: F.struct(
        (c["n"] - one["n"]).alias("n"), c["key"].bitwiseXOR(one["key"]).alias("key"),
        c["check"].bitwiseXOR(one["check"]).alias("check"))

    def take_out(state: Column, _: Column) -> Column:
        ones = F.transform(F.array_distinct(F.filter(state["cells"], pure)), lambda c: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"),
            _cells(c["key"], width).alias("cells")))
        return let(ones, lambda known: F.when(F.size(known) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c, i: F.aggregate(F.filter(
                known, lambda one: F.array_contains(one["cells"], i.cast("long"))), c, subtract)).alias("cells"),
            (state["found"] + F.size(known)).alias("found"))))

    end = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, take_out)
    return let(end, lambda state: F.when(F.forall(
        state["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), state["found"]))


def _differing(signed: Column) -> Column:
    """The number of hashes with one sign only, by peeling ever larger tables.

    If all get stuck, the hashes themselves are counted: one with both signs occurs twice.
    """
    def again(found: Column, width: Column) -> Column:
        return F.coalesce(found, peeled(table(signed, width), width))
    found = F.aggregate(F.array(*(F.lit(w).cast("long") for w in WIDTHS)), F.lit(None).cast("int"), again)
    return F.coalesce(found, 2 * F.size(F.array_distinct(F.transform(signed, lambda s: s["key"]))) - F.size(signed))


def likeness(one: Column, other: Column) -> Column:
    """Paragraphs common to both arrays of hashes, over those in either; 1 if both are empty."""
    both = F.size(one) + F.size(other)
    parts = F.floor(both / LOAD) + 1
    signed = lambda keys, sign: F.transform(keys, lambda k: F.struct(
        F.pmod(F.xxhash64(k, F.lit(2)), parts).alias("part"), k.alias("key"), F.lit(sign).alias("sign")))
    ordered = F.array_sort(F.concat(signed(one, 1), signed(other, -1)))
    # A last row of no part makes the fold finish the part before it.
    ended = F.concat(ordered, F.array(F.struct(F.lit(-1).cast("long").alias("part"), F.lit(0).cast(
        "long").alias("key"), F.lit(0).alias("sign"))))
    start = F.struct(F.lit(-1).cast("long").alias("part"), F.slice(ended, 1, 0).alias("rows"),
                     F.lit(0).alias("apart"))

    def step(state: Column, row: Column) -> Column:
        same = state["part"] == row["part"]
        return F.struct(
            row["part"].alias("part"),
            F.when(same, F.concat(state["rows"], F.array(row))).otherwise(F.array(row)).alias("rows"),
            F.when(same | (F.size(state["rows"]) == 0), state["apart"]).otherwise(
                state["apart"] + _differing(state["rows"])).alias("apart"))

    apart = F.aggregate(ended, start, step)["apart"]
    return F.when(both == 0, 1.0).otherwise(let(apart, lambda d: (both - d) / (both + d)))


def fingerprint(keys: Column) -> Column:
    """The smallest table of all the hashes, cell after cell as text."""
    signed = F.transform(keys, lambda k: F.struct(k.alias("key"), F.lit(1).alias("sign")))
    return F.array_join(F.transform(table(signed, F.lit(WIDTHS[0]).cast("long")), lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), "-")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document and the one with the next larger id.

    The last document is followed by the first.  Null ids come first; documents with the
    same id follow each other by the hash of their text.  Ids are split at quantiles into
    ranges of about equal size, and a range's first documents are also sent to the range
    before it, so that no range needs to see another.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID))
    cuts = sorted(set(docs.agg(F.percentile_approx(
        key, [i / ranges for i in range(ranges)], 20 * max(ranges, 500))).first()[0] or [0]))
    # Steps of falling powers of two find the last cut that is not above the id.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    bounds = F.array(*map(F.lit, cuts)) if len(cuts) <= 64 else F.from_json(
        F.lit(str(cuts)), "array<bigint>")
    located = F.aggregate(steps, F.lit(0), lambda at, n: F.when(
        F.get(bounds, at + n - 1) <= F.col("key"), at + n).otherwise(at))
    rows = docs.select("doc_id", text_of().alias("text"), key.alias("key")).withColumn("range", located)
    is_cut = F.get(bounds, F.col("range") - 1) == F.col("key")
    before = F.when(F.col("range") == 1, len(cuts)).otherwise(F.col("range") - 1)
    home = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(1).alias("guest"))
    sent = rows.withColumn("to", F.explode(F.when(is_cut, F.array(home, guest)).otherwise(
        F.array(home)))).select("doc_id", "key", "text", "to.*")
    order = Window.partitionBy("range").orderBy("guest", "key", F.xxhash64("text"))
    return sent.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select(
        "doc_id", "text", "next_text")


def compare_versions(pairs: DataFrame, text: str, other: str, name: str) -> DataFrame:
    """Adds the likeness of two text columns, as found from their fingerprints' tables."""
    keys = F.struct(paragraphs(text_of(text)).alias("one"), paragraphs(text_of(other)).alias("other"))
    return pairs.withColumn(name, let(keys, lambda k: likeness(k["one"], k["other"])))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how alike they are.

    The edited version ends with the beginning of the next document in place of its own
    last quarter.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Null texts count as empty; a table of one document compares
    it with itself; an empty table gives no rows.
    """
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - cut), F.left("next_text", cut))
    rows = with_next_text(docs).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), digest(F.col("edited")).alias("edited_sha256"),
        paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("changed"),
        paragraphs(F.col("next_text")).alias("following"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
