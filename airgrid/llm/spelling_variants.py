"""Group spelling variants of words: pairs one edit apart, found through a reduced alphabet.

Every letter is hashed to one of a few symbols, so a word has few one-edit neighbours in reduced form. Each reduced word
generates them, and a join with the reduced vocabulary brings together the words that may be one edit apart; the
original spellings decide. An edit that replaces a letter is generated from the word with the lower symbol, and one
that adds or drops a letter from the longer word, so each pair is found once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.session import run_dir

SYMBOLS = "abcdefgh"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """(doc_id, word) for each run of at least ``least`` Latin letters, A to Z in lower case; no rows for a null text."""
    letters = f"[a-z\\u00C0-\\u00FF]{{{least},}}"
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(letters), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(runs: DataFrame, least: int = 7, occurrences: int = 2) -> DataFrame:
    """(word, n) for each word of at least ``least`` characters that occurs ``occurrences`` times or more."""
    return runs.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def reduced(word: Column) -> Column:
    """The word with every letter hashed to a symbol."""
    return F.array_join(F.transform(F.split(word, ""), lambda c: F.substring(
        F.lit(SYMBOLS), F.ascii(c) % len(SYMBOLS) + 1, F.lit(1))), "")


def neighbourhood(form: Column) -> Column:
    """The reduced word itself and those one edit away, on the side that generates them."""
    places = F.sequence(F.lit(1), F.char_length(form))

    def without(place: Column, instead: Column) -> Column:
        return F.concat(F.substring(form, F.lit(1), place - 1), instead, F.substring(form, place + 1, F.char_length(form)))

    def replaced(place: Column) -> Column:
        higher = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > F.substring(form, place, F.lit(1)))
        return F.transform(higher, lambda s: without(place, s))

    dropped = F.transform(places, lambda place: without(place, F.lit("")))
    return F.array_distinct(F.concat(F.array(form), dropped, F.flatten(F.transform(places, replaced))))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for each unordered pair of words exactly one edit apart."""
    formed = words.where("word <> ''").withColumn("form", reduced(F.col("word")))
    asking = formed.select("word", "n", "form", F.explode(neighbourhood(F.col("form"))).alias("key")) \
        .select("word", "n", "key", (F.col("key") == F.col("form")).alias("same"))
    others = formed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("form").alias("key"))
    once = ~F.col("same") | (F.col("word") < F.col("other"))
    return asking.join(others, "key").where(once & (F.levenshtein("word", "other", 1) == 1)) \
        .select("word", "n", "other", "other_n")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``words`` (word, n).

    Words are near if one inserted, dropped or replaced character tells them apart; ``n_near`` counts a word's near words.
    ``form`` is the most frequent of them, the smallest in code-point order on a tie, if it occurs at least ``ratio`` times as
    often as the word, and ``form_n`` its count. ``root`` is the last word reached by following forms, or the word itself.

    Rows that repeat a word add up. Rows without word or count are left out, the empty word has no near words, and
    an empty table gives no rows. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    spark, out = words.sparkSession, run_dir(words.sparkSession, "spelling_variants")
    words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{out}/words")
    words = spark.read.parquet(f"{out}/words")
    sides = F.array(F.struct("word", "n", "other", "other_n"),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                             F.col("word").alias("other"), F.col("n").alias("other_n")))
    nearest = near_pairs(words).select(F.inline(sides)).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("least"), "other")).alias("best"))
    frequent = -F.col("best.least") >= ratio * F.col("n")
    nearest.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"),
                   F.when(frequent, -F.col("best.least")).alias("form_n")).write.parquet(f"{out}/near")
    near = spark.read.parquet(f"{out}/near")
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with each form followed, which bounds the steps; every pass doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 1), ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), F.col("n").cast("long").alias("n"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form_n").cast("long").alias("form_n"))
