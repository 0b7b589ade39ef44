"""Group spelling variants: words within one inserted, deleted or replaced letter of a much more common one.

One edit changes at most two letters of a word's multiset, seen as a binary
vector with a place for each letter and repetition.  The letters are dealt to
three parts, so two near words agree in at least one of them.  They also agree
in their first or their last half.  A signature is an agreeing part with an
agreeing half; words are compared when they share one.  A signature of many
words is drawn closer before its words are compared: they must also be equal
after removing one letter outside the common half, which few words can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourscope.sources.workspace import checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

#: Parts that the letters are dealt to: one more than the places in which the letters of near words may differ.
PARTS = 3

#: Up to so many words under a signature are compared with each other.
CROWD = 100


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters, A to Z in lower case; null for a null text."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTER_RUN), F.lit(0))


def _part(letters: Column, number: int) -> Column:
    return F.array_join(F.filter(letters, lambda letter: F.pmod(F.xxhash64(letter), F.lit(PARTS)) == number), "")


def _signatures(word: Column) -> Column:
    """Signatures of a word, each with the first and the last place that it leaves open.

    Near words of one length agree in a half of that length, others in a half
    of the shorter one's; so a word has signatures for two lengths.
    """
    size = F.length(word)
    letters = F.array_sort(F.split(word, ""))
    parts = [_part(letters, number) for number in range(PARTS)]
    found = []
    for shorter in (size, size - 1):
        head = F.floor(shorter / 2).cast("int")
        tail = shorter - head
        halves = [
            ("head", F.substring(word, F.lit(1), head), head + 1, size),
            ("tail", F.substring(word, size - tail + 1, tail), F.lit(1), size - tail),
        ]
        for side, half, first, last in halves:
            for number, part in enumerate(parts):
                key = F.xxhash64(shorter, F.lit(side), half, F.lit(number), part)
                found.append(F.struct(key.alias("key"), first.alias("first"), last.alias("last")))
    return F.array(*found)


def _near(keyed: DataFrame) -> DataFrame:
    """Pairs of near words that share a ``key``, the smaller word first."""
    left = keyed.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    return left.join(right, "key").filter("a < b AND levenshtein(a, b, 1) = 1").drop("key")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) within one edit, as (a, a_n, b, b_n) with a before b; needs a checkpoint folder."""
    signed = words.select("word", "n", F.explode(_signatures(F.col("word"))).alias("s")).select("word", "n", "s.*")
    signed = signed.withColumn("crowd", F.count("*").over(Window.partitionBy("key"))).checkpoint()
    few = signed.filter(F.col("crowd") <= CROWD)
    shortened = F.transform(
        F.sequence("first", "last"),
        lambda at: F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word"))),
    )
    closer = signed.filter(F.col("crowd") > CROWD).select(
        "word", "n", "key", F.explode(F.concat(F.array("word"), shortened)).alias("left")
    )
    closer = closer.select("word", "n", F.xxhash64("key", "left").alias("key"))
    return _near(few).union(_near(closer)).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form, twice as far in each round; needs a checkpoint folder."""
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = ends.join(onward, "root", "left").checkpoint()
        ends = further.select("word", F.coalesce("onward", "root").alias("root"))
        if further.filter("onward IS NOT NULL").isEmpty():
            return ends


def spelling_variants(occurrences: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words with the form that each is probably a variant of.

    ``occurrences`` has a row for each time a word is used; null words, words
    of fewer than ``least_length`` code points and words used less than
    ``least_count`` times are left out.  A word's form is its most common near
    word, the smallest of equally common ones, if that is at least twice as
    common as the word itself.  Returns word, n, n_near (number of near words),
    form, form_n (both null without a form) and root, reached by following
    forms to the last one.  An empty table gives no rows.
    """
    checkpoint_dir(occurrences.sparkSession)
    named = occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= least_length)
    words = named.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n")
    )
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
