"""Rule-based document quality: a table of thresholds compiled into one projection.

Every statistic is a built-in column expression over the document's own text, so a
corpus is judged in the scan itself: no shuffle, no user functions, and a long text
costs its own row only.

Defined results: a null or empty text has no words and fails the base rule; repeated
rows are judged alike, each on its own; other columns are never read, whatever they
are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.text import WORD, count_of, words
from bookingflow.session import Tables

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Repeated phrases are windows of this many words.
PHRASE = 3

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is was that for on with as are by at be this from it or "
    "der die das und den von zu mit ist im nicht des auf für als dem ein eine sich auch "
    "de la le et les en un une du que qui dans pour par sur au avec pas est des "
    "el y a los se del las por con una su para es al lo no"
).split()

#: (rule, statistic, lowest value allowed, highest value allowed)
THRESHOLDS = (
    ("word_length", "word_chars / n_words", 2.0, 20.0),
    ("symbols", "n_symbols / n_words", None, 0.25),
    ("exclamations", "n_exclamations / n_words", None, 0.5),
    ("stop_words", "n_stop_words / n_words", 0.02, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.6),
)


def _shift(function: str, value: Column) -> Column:
    return F.call_function(function, value, F.col("bits"))


def _statistics(docs: DataFrame) -> DataFrame:
    """doc row plus text statistics. Arrays that later expressions read more than once are columns
    of their own, so that each is computed once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("row", text.alias("text"), words(F.col("text")).alias("w"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    # Most texts repeat no phrase, which one pass over the phrases' hashes tells. In the others a phrase gets its hash
    # in the high bits and its place in the low ones, so that one sort of plain numbers brings equal phrases together;
    # neighbours with equal hashes are then compared word by word.
    bits = F.length(F.bin(F.size("w")))
    places = F.when(F.size("w") >= PHRASE, F.sequence(F.lit(0), F.size("w") - PHRASE))
    counted = split.select(
        "row", "w", bits.alias("bits"),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        count_of(F.col("text"), "!").alias("n_exclamations"),
        F.size(F.filter("w", lambda x: x.isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(places, F.array().cast("array<int>")).alias("places"))
    hashed = counted.withColumn("hashes", F.transform(
        "places", lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(PHRASE)]))).drop("places")
    phrases = F.transform("hashes", lambda x, i: _shift("shiftleft", x).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    keyed = hashed.withColumn("phrases", F.when(repeats, F.sort_array(phrases))
                              .otherwise(F.array().cast("array<bigint>"))).drop("hashes")

    def both_places(a: Column, b: Column) -> Column:
        at = [x.bitwiseAND(_shift("shiftleft", F.lit(1).cast("long")) - 1).cast("int") for x in (a, b)]
        equal = _shift("shiftrightunsigned", a.bitwiseXOR(b)) == 0
        for k in range(PHRASE):
            equal = equal & (F.get("w", at[0] + k) == F.get("w", at[1] + k))
        return F.when(equal, F.array(*at)).otherwise(F.array().cast("array<int>"))

    pairs = F.zip_with("phrases", F.slice("phrases", F.lit(2), F.size("phrases")), both_places)
    placed = keyed.withColumn("at", F.sort_array(F.array_distinct(F.flatten(pairs)))).drop("w", "phrases")
    # A repeated phrase covers PHRASE words, or fewer of its own where the next one begins inside it.
    steps = F.zip_with("at", F.slice("at", F.lit(2), F.size("at")),
                       lambda a, b: F.least(F.lit(PHRASE), F.coalesce(b - a, F.lit(PHRASE))))
    covered = F.aggregate(steps, F.lit(0), lambda total, x: total + x).cast("long")
    return placed.withColumn("n_repeat_words", covered).drop("at", "bits")


def broken_rules(thresholds=THRESHOLDS) -> Column:
    """Names of the rules that a document breaks, as one array column over its statistics."""
    broken = []
    for rule, statistic, low, high in thresholds:
        value = F.try_divide(*[F.col(x) for x in statistic.split(" / ")])
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value < low)
        if high is not None:
            outside = outside | (value > high)
        broken.append(F.when(outside, F.lit(rule)))
    return F.array_compact(F.array(*broken))


def judge_quality(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One row per document row: the given row as struct ``row``, its statistics, ``base_failed``
    (too short, or more than half its words in repeated phrases), ``broken_rules`` and ``kept``."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = _statistics(rows).withColumns({"base_failed": base, "broken_rules": broken_rules(thresholds)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def keep_good_documents(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The documents that pass every rule, with their own columns unchanged.

    Reading the row's number keeps the filter above the projection. Pushed below it, the filter would repeat
    every statistic's expression inside every other, which the optimizer does not finish."""
    judged = judge_quality(docs, thresholds).select("row", "kept", F.monotonically_increasing_id().alias("place"))
    return judged.where("kept and place >= 0").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document of a corpus folder."""
    docs = Tables(spark, folder)["documents"].select("doc_id", "text")
    return judge_quality(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_exclamations", "n_stop_words", "n_lines", "broken_rules")
