"""Benchmark questions in a corpus, also with other numbers, names and units.

Words become templates: numbers, names and units turn into typed placeholders, all other words are
compared in lower case without punctuation.  Windows of eight words are joined by hash with those of
the benchmark, both as templates and as the plain words in lower case, which finds exact copies of any
words and in any case; a shorter item is one window.  Windows that many items share, such as a common
prompt, say nothing about one item and count only where an item has no others.  Along one alignment of
a document with an item,
most names must stand for the same name in the document each time; otherwise the match is a
coincidence of form, and windows with a name that changes its meaning do not count.  Equal numbers
may be separate parameters of an item, so each may change alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.ordering import broadcast_if_small
from .words import indexes, let, split_words

WINDOW = 8
LEAST_LITERALS = 4  # words of a window that must not be placeholders
LEAST_SHARE = 0.5  # of an item's windows that a document must hold

COMMON = 20  # a window in more items than this belongs to a shared prompt

# Units of measure, as written behind a number.
UNITS = ("%", "percent", "mm", "cm", "m", "km", "millimeters?", "centimeters?", "meters?", "kilometers?", "metres?", "kilometres?",
         "in", "inch", "inches", "ft", "foot", "feet", "yd", "yards?", "mi", "miles?",
         "mg", "g", "kg", "grams?", "kilograms?", "kilos?", "tons?", "tonnes?", "oz", "ounces?", "lbs?", "pounds?",
         "ml", "cl", "l", "liters?", "litres?", "gallons?", "pints?", "cups?",
         "ms", "s", "sec", "seconds?", "min", "mins", "minutes?", "h", "hrs?", "hours?", "days?", "weeks?", "months?", "years?",
         "mph", "kmh", "c", "f", "degrees?", "usd", "eur", "gbp", "dollars?", "euros?", "cents?")

# Words that often open a sentence and are no names.
OPENERS = ("A", "After", "All", "An", "And", "Are", "As", "At", "Before", "But", "By", "Calculate", "Can", "Do", "Does", "Each",
           "Every", "Find", "For", "From", "Given", "He", "Her", "His", "How", "However", "If", "In", "Is", "It", "Its", "Let",
           "My", "No", "Not", "Now", "Of", "On", "One", "Or", "Our", "She", "So", "Some", "Suppose", "That", "The", "Their",
           "Then", "There", "These", "They", "This", "Those", "To", "Today", "Was", "We", "What", "When", "Where", "Which",
           "While", "Who", "Why", "With", "You", "Your")


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, digits and %, with ``@`` before names and ``~`` before units.

    A name is a capitalised word, also at the start of a sentence unless it is one of the usual
    openers.  A unit follows a number and is a word of its own, however it was written.
    """
    marked = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<![^\s\"(\p{{Pi}}])(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))", "@")
    bare = F.lower(F.regexp_replace(marked, r"[^\p{L}\p{N}%@\s]+", ""))
    words = split_words(F.regexp_replace(bare, rf"(?<=[0-9])\s*+(?=(?:{'|'.join(UNITS)})(?!\S))", " ~"))
    return F.filter(words, lambda w: ~w.isin("%", "@"))


def kind(word: Column) -> Column:
    """The placeholder for a word of :func:`plain_words`, or NULL if it is no parameter."""
    # Digits sort before the colon, so most words need no pattern.
    return F.when(word < ":", F.when(word.rlike("^[0-9]+$"), "<number>")) \
        .when(word.startswith("@"), "<name>").when(word.startswith("~"), "<unit>")


def plain(word: Column) -> Column:
    """A word of :func:`plain_words` without the mark of names and units."""
    return F.ltrim(word, F.lit("@~"))


def window_hashes(words: Column, width: int, form: Callable[[Column], Column]) -> Column:
    """A hash of each run of ``width`` words in the given form."""
    return let(F.transform(words, lambda w: F.xxhash64(form(w))), lambda h: F.transform(
        indexes(F.size(h) - (width - 1)), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))


def template(word: Column) -> Column:
    return F.coalesce(kind(word), word)


def item_windows(words: Column, width: int) -> Column:
    """The windows of an item as structs: place ``at``, ``names`` (per word a hash of the name, NULL
    for other words), ``open`` (whether enough plain words let it match as a template) and
    ``hashes`` of the forms that may match."""
    def cut(templates: Column) -> Column:
        return let(window_hashes(words, width, plain), lambda exact: F.transform(exact, lambda h, i: let(
            F.slice(words, i + 1, width), lambda own: let(
                F.size(F.filter(own, lambda w: kind(w).isNull())) >= LEAST_LITERALS, lambda enough: F.struct(
                    i.alias("at"), F.transform(own, lambda w: F.when(w.startswith("@"), F.xxhash64(plain(w)))).alias("names"),
                    enough.alias("open"),
                    F.array_distinct(F.when(enough, F.array(h, F.get(templates, i))).otherwise(F.array(h))).alias("hashes"))))))

    return let(window_hashes(words, width, template), cut)


def text_windows(words: Column, width: int) -> Column:
    """The windows of a document in both forms, as structs: ``hash``, place ``at`` and ``values``, a
    hash of each word."""
    return let(F.transform(words, lambda w: F.xxhash64(plain(w))), lambda values: F.concat(*[
        F.transform(window_hashes(words, width, form), lambda h, i: F.struct(
            h.alias("hash"), i.alias("at"), F.slice(values, i + 1, width).alias("values"))) for form in (template, plain)]))


def held(places: Column, names: Column) -> Column:
    """The windows of one alignment (structs with their place ``at`` in the item) that count as held.

    ``names`` has a struct for each name of the item: its place ``at``, the name ``q`` and what
    stands there in the document, ``d``.  Each name means what it stands for most often.
    """
    def judge(votes: Column) -> Column:
        meant = F.filter(votes, lambda v, i: ~F.exists(F.slice(votes, 1, i), lambda u: u["q"] == v["q"]))
        return let(F.filter(names, lambda s: ~F.exists(meant, lambda v: (v["q"] == s["q"]) & (v["d"] == s["d"]))), keep)

    def keep(wrong: Column) -> Column:
        return F.when(2 * F.size(wrong) < F.size(names), places).otherwise(F.filter(places, lambda p: ~F.exists(
            wrong, lambda s: s["at"].between(p["at"], p["at"] + (WINDOW - 1)))))

    votes = F.transform(F.array_distinct(F.transform(names, lambda s: F.struct(s["q"].alias("q"), s["d"].alias("d")))),
                        lambda p: F.struct((-F.size(F.filter(names, lambda s: (s["q"] == p["q"]) & (s["d"] == p["d"])))).alias("n"),
                                           p["q"].alias("q"), p["d"].alias("d")))
    return F.when(F.size(names) == 0, places).otherwise(let(F.array_sort(votes), judge))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs (``key``, ``item``) where the document holds at least half of the item's windows, or
    of those that other parameters leave recognisable, and that ``share``.

    Texts without words and NULL keys match nothing.  Repeated rows count once.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(
        F.col(item).alias("id"), plain_words(F.col(item_text)).alias("_words")).where(F.size("_words") > 0).distinct()
    items = materialize(items.select(F.struct("id", F.xxhash64("_words").alias("text")).alias("_item"), "_words"))
    width = F.least(F.size("_words"), F.lit(WINDOW))
    widths = sorted(r[0] for r in items.select(width).distinct().collect()) or [WINDOW]
    windows = materialize(reduce(DataFrame.union, [
        items.where(width == n).select("_item", F.explode(item_windows(F.col("_words"), n)).alias("q")) for n in widths]))
    exact = F.col("q.hashes")[0]
    prompts = windows.groupBy(exact.alias("_prompt")).agg(F.count_distinct("_item").alias("n")).where(F.col("n") > COMMON)
    windows = windows.join(prompts, exact == F.col("_prompt"), "left").select("_item", "q", F.col("_prompt").isNull().alias("_own"))
    with_own = windows.where("_own").select("_item").distinct().withColumn("_any", F.lit(True))
    windows = materialize(windows.join(with_own, "_item", "left").where(F.col("_own") | F.col("_any").isNull()).select("_item", "q"))
    totals = windows.groupBy("_item").agg(F.count("q").alias("_total"), F.count_if("q.open").alias("_total_open"))
    questions = windows.join(totals, "_item") \
        .select("_item", "_total", "_total_open", F.col("q.at").alias("_at"), F.col("q.open").alias("_open"),
                F.col("q.names").alias("_names"), F.explode("q.hashes").alias("_hash"))
    questions = broadcast_if_small(materialize(questions), 1_000_000)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    # Hashes alone find the documents that share any window; only those are looked at closely.
    touched = rows.select("_key", F.explode(let(plain_words(F.col("_text")), lambda words: F.concat(*[
        window_hashes(words, n, form) for n in widths for form in (template, plain)]))).alias("hash")) \
        .join(questions, F.col("hash") == F.col("_hash"), "left_semi").select("_key").distinct()
    found = rows.join(broadcast_if_small(materialize(touched), 1_000_000), "_key", "left_semi") \
        .select("_key", F.explode(let(plain_words(F.col("_text")), lambda words: F.concat(*[
            text_windows(words, n) for n in widths]))).alias("w")) \
        .select("_key", "w.hash", "w.at", "w.values") \
        .join(questions, F.col("hash") == F.col("_hash"))
    names = F.filter(F.transform("_names", lambda q, i: F.struct(
        (F.col("_at") + i).alias("at"), q.alias("q"), F.get("values", i).alias("d"))), lambda s: s["q"].isNotNull())
    one = ["_key", "_item", "_total", "_total_open"]
    aligned = found.groupBy(*one, (F.col("at") - F.col("_at")).alias("shift")).agg(
        F.collect_set(F.struct(F.col("_at").alias("at"), F.col("_open").alias("open"))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set(names))).alias("names"))
    places = F.array_distinct(F.flatten(F.collect_list("places")))
    return aligned.withColumn("places", held(F.col("places"), F.col("names"))).groupBy(*one).agg(places.alias("places")) \
        .select(F.col("_key").alias(key), F.col("_item.id").alias(item), F.greatest(
            F.size("places") / F.col("_total"),
            F.try_divide(F.size(F.filter("places", lambda p: p["open"])), F.col("_total_open"))).alias("share")) \
        .where(F.col("share") >= LEAST_SHARE)
