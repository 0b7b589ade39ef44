"""How far the sources of a language differ in their choice of words.

Each source gives every kept term a share of its words; the divergence of two
sources sums (p - q)^2 / (p + q) over all terms.  Most terms are missing from
most sources, and a missing term's share depends on the source alone.  So a sum
starts from the value that two sources have for a term missing from both, and
is corrected for terms that one has, then for terms that both have.

For the last step the terms are rows of source-ordered shares, inserted into
frequent-pattern trees.  Terms that begin alike share a path, and every node is
weighed against each of its ancestors once, with the number of terms behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourscope.llm.spelling import CAPITALS, SMALL
from hourscope.session import ship_library
from hourscope.sources.workspace import checkpoint_dir

#: Terms are runs of letters A to Z and characters beyond ASCII; all other characters separate them.
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in CAPITALS + SMALL)

#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000


def share(count: Column, total: Column, kept: Column) -> Column:
    """Share of a term used ``count`` times among ``total`` words, each of the ``kept`` terms counted twice more.

    Decimals keep the product exact for any count.
    """
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, F.greatest(total + 2 * kept, F.lit(1)).cast("decimal(19,0)")) + 1


def gap(p, q, divide=lambda a, b: F.call_function("div", a, b)):
    """Whole part of (p - q)^2 / (p + q)."""
    return divide((p - q) * (p - q), p + q)


class TermTree:
    """A frequent-pattern tree: a node is a source with its share of the terms whose rows run through it."""

    def __init__(self):
        self.nodes: dict[tuple[int, int, int], int] = {}
        self.weights: list[int] = []

    def insert(self, root: int, sources: list[int], shares: list[int], terms: int) -> int:
        """Add a row for so many ``terms`` below ``root``, a number under 0; returns its last node."""
        at, nodes, weights = root, self.nodes, self.weights
        for key in zip(sources, shares):
            at = nodes.setdefault((at, *key), len(weights))
            if at == len(weights):
                weights.append(0)
            weights[at] += terms
        return at


def pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, summed for each tree.

    A batch has ``lang``, ``terms`` (how many have this row) and the lists
    ``sources``, ``shares`` and ``absent`` (what a missing term's share is).
    Returns lang, a, b and value, with source number a below b.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        tree, absent = TermTree(), {}
        rows = zip(*(batch.column(c).to_pylist() for c in ("sources", "shares", "absent", "terms")), langs.indices.to_pylist())
        for sources, shares, missing, terms, lang in rows:
            tree.insert(-1 - lang, sources, shares, terms)
            absent.update(zip(((lang, s) for s in sources), missing))
        if not tree.nodes:
            continue
        parent, source, p = np.array(list(tree.nodes), np.int64).T
        weight = np.array(tree.weights, np.int64)
        lang = np.empty(len(parent), np.int64)
        for node, above in enumerate(parent.tolist()):
            lang[node] = -1 - above if above < 0 else lang[above]
        base = np.array([absent[key] for key in zip(lang.tolist(), source.tolist())], np.int64)
        sums = []
        node, above = np.arange(len(parent)), parent
        while len(node := node[above >= 0]):
            above = above[above >= 0]
            value = (
                gap(p[above], p[node], np.floor_divide) - gap(p[above], base[node], np.floor_divide)
                - gap(base[above], p[node], np.floor_divide) + gap(base[above], base[node], np.floor_divide)
            )
            rows = pd.DataFrame({"lang": lang[node], "a": source[above], "b": source[node], "value": value * weight[node]})
            sums.append(rows.groupby(["lang", "a", "b"], as_index=False).sum())
            above = parent[above]
        if sums:
            found = pd.concat(sums).groupby(["lang", "a", "b"], as_index=False).sum()
            names = langs.dictionary.take(pa.array(found["lang"]))
            yield pa.RecordBatch.from_arrays([names, *(pa.array(found[c]) for c in ("a", "b", "value"))], ["lang", "a", "b", "value"])


def term_list(text: Column) -> Column:
    """Terms of a text, A to Z in lower case, with empty strings where separators follow each other."""
    return F.split(F.translate(text, SEPARATORS + CAPITALS, " " * len(SEPARATORS) + SMALL), " ")


def _kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Rows (lang, term, uses), where ``uses`` lists the sources with their counts, for terms found in enough documents."""
    terms = term_list(F.col("text"))
    kept = (
        docs.select("lang", F.explode(F.array_distinct(terms)).alias("term")).filter("term <> ''")
        .groupBy("lang", "term").agg(F.count("*").alias("documents")).filter(F.col("documents") >= least_documents)
    )
    counts = (
        docs.select("lang", "source", F.explode(terms).alias("term")).filter("term <> ''")
        .groupBy("lang", "source", "term").agg(F.count("*").alias("n"))
    )
    return counts.join(kept, ["lang", "term"]).groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"))


def _shares(docs: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Every source with its sizes, and every kept term with the shares of the sources that use it."""
    kept = _kept_terms(docs, least_documents).checkpoint()
    counts = kept.select("lang", "term", F.explode("uses").alias("use")).select("lang", "term", "use.*")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(
        F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use.n)).alias("lang_total"),
        F.count("*").alias("kept"),
    )
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["total", "lang_total", "kept"])
    groups = groups.select(
        "*", F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("number"),
        share(F.lit(0), F.col("total"), F.col("kept")).alias("absent"),
    ).checkpoint()
    used = counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    rows = used.groupBy("lang", "term").agg(
        share(F.sum("n"), F.first("lang_total"), F.first("kept")).alias("lang_share"),
        F.sort_array(F.collect_list(F.struct("number", "share", "absent", "source"))).alias("row"),
    )
    return groups, rows.checkpoint()


def _pair_values(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, as (lang, a, b, value) with source number a below b."""
    other = groups.select("lang", F.col("number").alias("b"), F.col("absent").alias("b_absent"))
    missing = groups.join(other, "lang").filter("number < b").select(
        "lang", F.col("number").alias("a"), "b", (F.col("kept") * gap(F.col("absent"), F.col("b_absent"))).alias("value")
    )
    alone = rows.select("lang", F.explode("row").alias("r")).groupBy("lang", "r.number", "r.share", "r.absent").count()
    differs = gap(F.col("share"), F.col("b_absent")) - gap(F.col("absent"), F.col("b_absent"))
    one = alone.join(other, "lang").filter("number <> b").select(
        "lang", F.least("number", "b").alias("a"), F.greatest("number", "b").alias("b"), (F.col("count") * differs).alias("value")
    )
    alike = rows.groupBy(
        "lang", F.col("row.number").alias("sources"), F.col("row.share").alias("shares"), F.col("row.absent").alias("absent")
    ).agg(F.count("*").alias("terms"))
    both = (
        alike.filter(F.size("sources") > 1).repartitionByRange("lang", "sources", "shares")
        .sortWithinPartitions("lang", "sources", "shares").mapInArrow(pair_corrections, "lang string, a long, b long, value long")
    )
    return missing.union(one).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the word choice of every source with the other sources of its language, and with the language.

    ``docs`` has text, lang and source; null counts as an empty string, other
    columns don't matter.  A language keeps the terms found in at least
    ``least_documents`` of its documents.  Returns lang, source, part, item,
    value and rank.  In part ``pair`` the item is another source and the value
    the divergence from it.  In part ``term`` the items are the ``top`` terms
    that the source uses more than its language does, by their own divergence.
    Ranks fall with the value; equal values are ordered by item.  An empty
    table gives no rows, and a source without terms has only pairs.
    """
    ship_library(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    groups, rows = _shares(docs, least_documents)
    pairs = _pair_values(groups, rows)
    named = groups.select("lang", "number", "source")
    both = pairs.union(pairs.select("lang", "b", "a", "value"))
    pair_part = (
        both.join(named.withColumnRenamed("number", "a"), ["lang", "a"])
        .join(named.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    used = rows.select("lang", "term", "lang_share", F.explode("row").alias("r")).filter("r.share > lang_share")
    term_part = used.select(
        "lang", "r.source", F.lit("term").alias("part"), F.col("term").alias("item"),
        gap(F.col("r.share"), F.col("lang_share")).alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pair_part.withColumn("rank", F.row_number().over(order)).union(
        term_part.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    )
