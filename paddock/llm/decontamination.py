"""Benchmark decontamination that also finds questions with other names and numbers.

Names, numbers and units in a text become typed placeholders; what is left is the text's
template.  Windows of ``WINDOW`` template words are hashed on both sides and joined.  A
document that holds at least half of an item's windows is a candidate.  Then the values
behind the placeholders decide: in a re-used question the same value of the item always
stands against the same value of the document.  A document may hold several versions of
an item, so each passage is judged by itself and one that passes is enough.

Short items, and those that are little but names and numbers, have no template worth the name.
They are searched word for word.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch, broadcast_if_small
from paddock.llm.lambdas import let

WINDOW = 8  # a power of two
SHORTEST = 4  # words of the shortest item that is searched, word for word; a power of two
COVERED = 0.5  # share of an item's windows that a document must hold
STEADY = 0.5  # share of slots whose value must stand against its most frequent partner
# Marks before a name, a number and a unit.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
# Units of length, weight, volume, time, money and share that may follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg oz lb lbs pound pounds ton tons ml l liter "
         "liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
         "months year years dollar dollars cent cents euro euros percent degrees mph kmh")


def marked_text(text: Column) -> Column:
    """Lower-case words with single blanks between them, no ASCII punctuation, and marks before slot values.

    Every capitalised word counts as a name, also where it only starts a sentence: both sides mark it
    alike, and its value then stands against itself.
    """
    t = F.regexp_replace(F.coalesce(text, F.lit("")), "[\x01-\x03]+", " ")
    t = F.regexp_replace(t, r"(^|\s)([^\s\p{L}\p{N}]*)(\p{Lu})", f"$1$2{NAME}$3")
    units = "|".join(UNITS.split())
    t = F.regexp_replace(t, rf"(\d[\d.,:/]*)(?:(\s?)({units})\b)?", f"{NUMBER}$1$2{UNIT}$3")
    t = F.regexp_replace(t, rf"{UNIT}(?![a-zA-Z])", "")
    t = F.regexp_replace(F.lower(t), r"[!-/:-@\[-`{-~]+", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def _windows(marked: Column) -> Column:
    """Hash of each run of ``WINDOW`` template words."""
    return _runs(F.regexp_replace(marked, "([\x01-\x03])[^\\s\x01-\x03]*", "$1"), WINDOW)


def _runs(words: Column, count: int) -> Column:
    """Hash of each run of ``count`` words, a power of two, in a text with single blanks."""
    out, width = F.transform(F.split(words, " "), lambda w: F.xxhash64(w)), 1
    while width < count:
        out = let(out, _doubled(width))
        width *= 2
    return out


def _doubled(width: int):
    """Joins each hash of ``width`` words with the one that follows it."""
    def run(h: Column) -> Column:
        firsts = F.slice(h, 1, F.greatest(F.size(h) - width, F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, F.get(h, i + width)))
    return run


def _slots(marked: Column) -> Column:
    """For each window its hash and the values behind its placeholders, in order."""
    def window(words: Column, hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(h.alias("window"), F.filter(
            F.slice(words, i + 1, WINDOW), lambda w: w.rlike("[\x01-\x03]")).alias("values")))
    return let(F.split(marked, " "), lambda words: let(_windows(marked), lambda hashes: window(words, hashes)))


def _passages(start: Column, length: Column) -> Column:
    """The passages of a document that a window counts for, by where an item of ``length`` words would start.

    These are the whole document, the exact start, and two overlapping ranges of starts: words added to or missing
    from a copy shift its start, while the next copy starts a whole item later.
    """
    near = F.floor(start / length)
    shifted = F.floor(start / length + 0.5)
    return F.array(*[F.struct(F.lit(i).alias("kind"), at.cast("bigint").alias("at"))
                     for i, at in enumerate([F.lit(0), start, near, shifted])])


def _word_for_word(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame | None:
    """``doc, item, length`` where a document holds all words of ``items(item, words, length)`` in a row; None without items."""
    found = None
    for width in (SHORTEST, WINDOW):
        some = items.where((F.col("length") < WINDOW) == F.lit(width < WINDOW))
        if some.isEmpty():
            continue
        heads = scratch.table(some.select("item", "words", "length", _runs(F.col("words"), width)[0].alias("head")), f"heads-{width}")
        heads = broadcast_if_small(heads)
        runs = docs.select("doc", F.explode(F.array_distinct(_runs(_plain(marked_text(F.col("text"))), width))).alias("head"))
        likely = scratch.table(runs.join(heads, "head").drop("head"), f"likely-{width}")
        whole = F.concat(F.lit(" "), _plain(marked_text(F.col("text"))), F.lit(" "))
        held = docs.join(broadcast_if_small(likely.select("doc").distinct()), "doc", "left_semi").select("doc", whole.alias("whole"))
        held = held.join(likely, "doc").where(F.contains("whole", F.concat(F.lit(" "), F.col("words"), F.lit(" ")))).select("doc", "item", "length")
        found = held if found is None else found.union(held)
    return found


def _plain(marked: Column) -> Column:
    return F.regexp_replace(marked, "[\x01-\x03]", "")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", scratch: Scratch | None = None) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, windows, item_windows, slots, changed, kind``.

    ``kind`` is ``verbatim`` where all slot values are the item's own, else ``reworded``; ``changed`` counts
    the item's values that stand against another one.  Items of fewer than ``WINDOW`` words, and those
    with more placeholders than words throughout, are found word for word only, and items of fewer than
    ``SHORTEST`` words say too little to be searched.  NULL and empty texts match nothing.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    whole = benchmark.select(F.col(item_col).alias("item"), marked_text(F.col(item_text_col)).alias("marked")).distinct()
    items = whole.select("item", F.size(F.split("marked", " ")).alias("length"), F.posexplode(_slots(F.col("marked"))).alias("no", "at"))
    items = items.select("item", "length", "no", "at.window", "at.values")
    items = scratch.table(items.where(F.size("values") <= WINDOW // 2), "item-windows")
    known = items.select("item", "window").distinct()
    sizes = known.groupBy("item").agg(F.count(F.lit(1)).alias("item_windows"))
    known = broadcast_if_small(scratch.table(known, "known"))
    found = docs.select("doc", F.explode(_windows(marked_text(F.col("text")))).alias("window")).join(known, "window")
    found = found.distinct().groupBy("doc", "item").agg(F.count(F.lit(1)).alias("windows")).join(sizes, "item")
    found = scratch.table(found.where(F.col("windows") >= COVERED * F.col("item_windows")).drop("windows"), "found")
    held = docs.join(broadcast_if_small(found.select("doc").distinct()), "doc", "left_semi")
    held = held.select("doc", F.posexplode(_slots(marked_text(F.col("text")))).alias("place", "at"))
    held = held.select("doc", "place", "at.window", F.col("at.values").alias("here"))
    hits = found.select("doc", "item").join(items, "item").join(held, ["doc", "window"])
    hits = hits.select("doc", "item", F.explode(_passages(F.col("place") - F.col("no"), F.col("length"))).alias("passage"), "window", "values", "here")
    passage = ["doc", "item", "passage"]
    hits = scratch.table(hits.groupBy(*passage, "window", "values", "here").agg(F.count(F.lit(1)).alias("times")), "hits")
    covered = hits.select(*passage, "window").distinct().groupBy(*passage).agg(F.count(F.lit(1)).alias("windows"))
    pairs = hits.select(*passage, "times", F.explode(F.arrays_zip("values", "here")).alias("slot"))
    pairs = pairs.groupBy(*passage, "slot.values", "slot.here").agg(F.sum("times").alias("n"))
    slots = pairs.groupBy(*passage, "values").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.max(F.when(F.col("values") == F.col("here"), F.col("n"))).alias("same"))
    slots = slots.groupBy(*passage).agg(
        F.count(F.lit(1)).alias("slots"), F.sum("n").alias("n"), F.sum("most").alias("most"),
        F.count(F.when(F.coalesce("same", F.lit(0)) < F.col("most"), 1)).alias("changed"))
    out = covered.join(slots, passage, "left").join(found, ["doc", "item"]).where(F.col("windows") >= COVERED * F.col("item_windows"))
    out = out.where(F.col("n").isNull() | (F.col("most") >= STEADY * F.col("n")))
    changed, count = F.coalesce("changed", F.lit(0)), F.coalesce("slots", F.lit(0))
    # The passage that holds most of the item speaks for the document, among equals the one with fewest changes.
    best = F.max(F.struct("windows", (-changed).alias("unchanged"), count.alias("slots"), "item_windows")).alias("best")
    out = out.groupBy("doc", "item").agg(best).select("doc", "item", "best.*").withColumn("changed", -F.col("unchanged"))
    out = out.select(
        F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "windows", "item_windows", "slots", "changed",
        F.when(F.col("changed") > 0, "reworded").otherwise("verbatim").alias("kind"))
    words = _plain(F.col("marked"))
    rest = whole.join(known.select("item").distinct(), "item", "left_anti").select("item", words.alias("words"), F.size(F.split(words, " ")).alias("length"))
    exact = _word_for_word(docs, scratch.table(rest.where(F.col("length") >= SHORTEST), "word-for-word"), scratch)
    if exact is None:
        return out
    count, none = F.greatest(F.max("length") - WINDOW + 1, F.lit(1)).cast("bigint"), F.lit(0).cast("bigint")
    exact = exact.groupBy("doc", "item").agg(count.alias("windows"))
    return out.union(exact.select("doc", "item", "windows", "windows", none, none, F.lit("verbatim")))
