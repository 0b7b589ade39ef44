"""Text operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gc
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourscope.llm import fingerprint as fp
from hourscope.llm import shingle_join, suffix_index
from hourscope.llm.bpe import Tokenizer, token_count
from hourscope.llm.components import connected_components
from hourscope.llm.following import with_next
from hourscope.llm.html_text import main_text
from hourscope.llm.language_id import UNKNOWN, language_of, learn_languages, predictions, profiles, unit
from hourscope.llm.line_dedup import drop_repeated_lines
from hourscope.llm.mixing import mix_sources
from hourscope.llm.neighbour_graph import _walk, nearest_neighbours
from hourscope.llm.queries import documents_without_passages
from hourscope.llm.shingle_join import similarity_groups
from hourscope.llm.suffix_index import drop_repeated_passages
from hourscope.llm.url_filter import Rule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed, size=400):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows."""
    rows = [None, "", "  \n ", "one", "One", "naïve \U0001f600 <|endoftext|> café", "be " * 3000]
    for i in range(12):
        base = words(120, i)
        rows.append(" ".join(base))
        rows.append(" ".join(base[:60] + ["changed"] + base[61:]))
        rows.append(" ".join(words(40, 100 + i) + words(60, 999) + words(40, 200 + i)))
    return list(enumerate(rows + rows[7:12]))


def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, size long")


def test_longest_rule_decides(spark):
    rules = [Rule("block", "net"), Rule("allow", "a.net", "/en/"), Rule("block", "a.net", "/en/x")]
    urls = ["http://b.a.net/en/y", "http://a.net/en/xy?q", "http://A.NET/", "http://net.org/", "http://anet/en/", "a.net/en/", None, "x://net"]
    df = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in df.collect()}
    assert got["http://b.a.net/en/y"] == ("b.a.net", "/en/y", "a.net/en/", "allow")
    assert got["http://a.net/en/xy?q"][2:] == ("a.net/en/x", "block")
    assert got["http://A.NET/"] == ("a.net", "/", "net/", "block")
    assert {got[u][2:] for u in ("http://net.org/", "http://anet/en/", "a.net/en/", None, "x://net")} == {(None, "allow")}


def test_ids_equal_the_tokenizers_library_and_decode_back(spark, texts):
    from tokenizers import Tokenizer as Reference

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Reference.from_file(path)
    rnd = random.Random(3)
    odd = ["".join(chr(rnd.choice([rnd.randrange(32, 127), rnd.randrange(160, 0x3000), 9, 10, 32, 0x1F600])) for _ in range(60)) for _ in range(300)]
    rows = texts + [(1000 + i, t) for i, t in enumerate(odd)]
    bpe = Tokenizer(spark, path)
    df = docs(spark, rows).withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
    for r in df.withColumn("n", token_count(F.col("ids"))).collect():
        wanted = reference.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == wanted and r.n == len(wanted)
        assert r.back == (r.text or "")


def test_mix_meets_capped_targets_and_repeats(spark):
    rows = [(i, "x " * (1 + i % 7), s) for i, s in enumerate(["a"] * 40 + ["b"] * 300 + ["c"] * 300 + [None] * 100)] + [(9999, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df, [5, 2, 1], share=1.5).collect()
    total, targets = {}, {}
    for r in got:
        total[r.source] = total.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
        assert r.copies <= 2
    sizes = {r.source: r.source_size for r in got}
    assert targets["a"] == 2 * sizes["a"] and targets[None] == 2 * sizes[None]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(total[s] - targets[s]) <= 7 for s in total)
    again = mix_sources(df.repartition(5), [5, 2, 1], share=1.5).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_article_is_kept_without_its_surroundings():
    prose = "A sentence, with commas, that is long enough to count as prose. " * 3
    page = f"""<html><head><title>T</title><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><div id=main><h1>Big &amp; bold</h1><p>{prose}<p>Second,&nbsp;part<br>here.
    <form><input>Search</form><script>var a = "</p>";</script></div><div class="comments"><p>{prose}</p></div><footer>End</footer>"""
    assert main_text(page) == f"Big & bold\n{prose.strip()}\nSecond, part here."
    assert main_text("") == main_text("<script>x</script>") == ""


def test_languages_are_predicted_in_little_memory():
    texts = pd.Series([None, "17", *(" ".join(words(3, i % 50)) for i in range(9000))])
    known = unit(profiles(["w1 w2 w3", "other words"]))
    tracemalloc.start()
    found = pd.concat(list(predictions(texts, ["a", "b"], known)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["lang"].tolist() == [UNKNOWN] * 2 + ["a"] * 9000
    # All profiles at once take 37 MB, and three times that while they are scaled.
    assert peak < 30e6


def test_a_batch_of_texts_is_not_held_as_strings_while_languages_are_predicted(spark, monkeypatch):
    for kind in ("arrow_udf", "pandas_udf"):
        monkeypatch.setattr(F, kind, lambda returns: lambda work: lambda column: work)
    texts = pa.array(f"{i} " * 1000 for i in range(1000, 9000))
    tracemalloc.start()
    found = [row["lang"] for part in language_of({}, None, spark)(iter([texts])) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [UNKNOWN] * 8000
    # The texts have 40 MB.
    assert peak < 20e6


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": "lomira", "bb": "zkrtuv"}
    rnd = random.Random(5)
    text = lambda lang: " ".join("".join(rnd.choice(sounds[lang]) for _ in range(5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in sounds]
    found = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(text(lang), lang) for _ in range(20) for lang in sounds] + [(None, "und"), ("12 !", "und")]
    for r in spark.createDataFrame(new, "text string, lang string").withColumn("found", language_of(found, F.col("text"), spark)).collect():
        assert r.found.lang == r.lang and 0 <= r.found.score <= 1


def brute_groups(texts, length, percent):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("frequent", [64, 1])
def test_similarity_groups_equal_brute_force(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr("hourscope.llm.shingle_join.FREQUENT", frequent)
    some = texts[:25]
    got = {r.id: (r.n_shingles, r.component) for r in similarity_groups(docs(spark, some), 4, 85).collect()}
    assert got == brute_groups(some, 4, 85)


def test_crowded_keys_find_every_link_between_copies_unlike_the_first(spark, monkeypatch):
    monkeypatch.setattr("hourscope.llm.shingle_join.FREQUENT", 4)
    rnd, base, rows = random.Random(5), words(80, 7), []
    for _ in range(25):
        copy = list(base)
        for _ in range(rnd.choice([1, 3, 4, 5])):
            at = rnd.randrange(len(copy))
            copy[at : at + 1] = rnd.choice([[], [f"new{rnd.randrange(99)}"], ["same"], [copy[at], f"more{rnd.randrange(99)}"]])
        rows.append(" ".join(copy))
        # A copy of the copy is near it, but may be far from all others.
        copy[rnd.randrange(len(copy))] = "again"
        rows.append(" ".join(copy))
    rnd.shuffle(rows)
    made = list(enumerate(rows))
    got = {r.id: (r.n_shingles, r.component) for r in similarity_groups(docs(spark, made), 4, 85).collect()}
    assert got == brute_groups(made, 4, 85)
    assert len({component for _, component in got.values()}) > 3


def test_token_results_leave_a_worker_in_small_parts(spark, monkeypatch):
    tokens = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(F, "pandas_udf", lambda kind: lambda work: lambda column: work)
    texts = pd.Series([" ".join(words(2000, i)) for i in range(200)])
    ids = list(tokens.encode(None)(iter([texts])))
    back = list(tokens.decode(None)(iter(ids)))
    assert len(ids) > 2 and max(part.str.len().sum() for part in ids) < 2_000_000
    assert pd.concat(back).tolist() == texts.tolist()


def test_workers_drop_the_tokenizer_when_they_go_on_to_other_work(spark):
    def coders(batches):
        for _ in batches:
            yield pd.DataFrame({"n": [sum(type(o).__name__ == "BytePairCoder" for o in gc.get_objects())]})

    tokens = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    many = spark.range(0, 64, 1, 16)
    assert many.select(tokens.encode(F.col("id").cast("string")).alias("ids")).filter("length(ids) > 0").count() == 64
    assert {r.n for r in many.mapInPandas(coders, "n long").collect()} == {0}


def test_sets_that_share_only_a_part_are_not_set_apart_one_by_one(spark, monkeypatch):
    monkeypatch.setattr("hourscope.llm.shingle_join.FREQUENT", 4)
    rounds, compare = [], shingle_join._differences_from_hubs
    monkeypatch.setattr(shingle_join, "_differences_from_hubs", lambda *given: rounds.append(1) or compare(*given))
    # Each text has less of its own than the one before, and so lacks more than it adds.
    made = [(i, " ".join(words(40, 3) + [f"own{i}x{k}" for k in range(24 - i)])) for i in range(20)]
    got = {r.id: (r.n_shingles, r.component) for r in similarity_groups(docs(spark, made), 4, 85).collect()}
    assert got == brute_groups(made, 4, 85)
    assert len(rounds) <= 4


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 50), (7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40, 60: 40}


def test_passages_of_a_table_are_looked_up_in_the_indexes_of_earlier_batches(spark, texts, monkeypatch, tmp_path):
    levels, scan = [], suffix_index.merge_scan
    monkeypatch.setattr(suffix_index, "merge_scan", lambda new, earlier: levels.append(len(earlier)) or scan(new, earlier))
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.n_removed for r in documents_without_passages(spark, str(tmp_path)).collect()}
    # The second batch merges its index with the first one's.
    assert levels == [0, 1, 1, 2]
    assert got == {r.id: r.n_bytes - len(r.kept) for r in drop_repeated_passages(docs(spark, texts), 50).collect()}


def test_only_passages_that_begin_like_another_documents_enter_the_indexes(spark, monkeypatch):
    rows, scan = [], suffix_index.merge_scan
    monkeypatch.setattr(suffix_index, "merge_scan", lambda new, earlier: rows.extend(new.collect()) or scan(new, earlier))
    own = [" ".join(words(100, i, 10**9)) for i in range(6)]
    common = " ".join(words(20, 77, 10**9))
    texts = [*enumerate(own), (6, own[0][:300] + common), (7, common + own[1][:20])]
    got = {r.id: r.n_bytes - len(r.kept) for r in drop_repeated_passages(docs(spark, texts), 50, 2).collect()}
    assert {r.id for r in rows} == {0, 6, 7}
    assert got == {**dict.fromkeys(range(6), 0), 6: 300, 7: len(common)}


@pytest.mark.parametrize("batches", [1, 3])
def test_passages_of_smaller_ids_go_byte_by_byte(spark, texts, batches):
    got = {r.id: (r.kept, r.n_bytes) for r in drop_repeated_passages(docs(spark, texts), 50, batches).collect()}
    first = {}
    for i, t in texts:
        data = (t or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone.update(range(k, k + 50))
        assert got[i] == (bytes(b for k, b in enumerate(data) if k not in gone), len(data))


@pytest.mark.parametrize("size", [6, 100])
def test_small_tables_give_all_neighbours_with_many_partitions(spark, size):
    rows = np.random.default_rng(size).normal(size=(size, 8))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
        got = {(r.query_id, r.rank): r.id for r in nearest_neighbours(df, every=50).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    near = {q: [int(i) for i in np.argsort(-(unit @ unit[q])) if i != q][:5] for q in range(0, size, 50)}
    assert got == {(q, rank): i for q, ids in near.items() for rank, i in enumerate(ids, 1)}


def test_a_query_walks_until_nothing_nearer_is_left(spark):
    angles = np.linspace(0, 1, 14)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).tolist()
    nodes = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<float>").coalesce(1)
    chain = [(i, j) for i in range(14) for j in (i - 1, i + 1) if 0 <= j < 14]
    graph = spark.createDataFrame(chain, "id long, near long").coalesce(1)
    asked = pd.DataFrame({"query": [99], "node": [0], "vector": [vectors[13]]})
    assert _walk(graph, nodes, asked).orderBy(F.desc("score")).first().id == 13


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(20)] + [(300, None), (350, [0.0] * 8), (400, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(df, every=50).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.id
    assert sorted(found) == [0, 50, 100, 150, 200]
    assert [found[0][k] for k in range(1, 6)] == [200, 201, 202, 203, 204]
    x = np.array([v for _, v in rows[:220]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = [len({*np.argsort(-(x @ x[q] - 9 * (np.arange(220) == q)), kind="stable")[:5]} & {*found[q].values()}) for q in (50, 100, 150)]
    assert sum(hits) >= 14


def test_fingerprints_merge_and_estimate(spark):
    a, b = " ".join(words(3000, 1, 10**6)), " ".join(words(1500, 1, 10**6) + words(1500, 2, 10**6))
    df = spark.createDataFrame([(a, b, f"{a}\n{b}")], "a string, b string, c string")
    for c in "abc":
        df = fp.add_sketch(df, c, f"s{c}")
    r = df.select(fp.resemblance(F.col("sa"), F.col("sb")), fp.containment(F.col("sa"), F.col("sb")), fp.distinct_shingles(F.col("sa")),
                  fp.resemblance(fp.merged(F.col("sa"), F.col("sb")), F.col("sc"))).first()
    assert r[0] == pytest.approx(1 / 3, abs=0.15) and r[1] == pytest.approx(0.5, abs=0.2)
    assert r[2] == pytest.approx(3000, rel=0.3) and r[3] > 0.9


def test_each_row_meets_its_successor(spark):
    ids = [5, 1, 9, 700, 12, 13, -4]
    got = {r.doc_id: r.next_text for r in with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), ["text"], ranges=3).collect()}
    order = sorted(ids)
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_empty_tables_give_empty_results(spark):
    empty = docs(spark, []).withColumn("source", F.lit("a")).withColumn("lang", F.lit("en"))
    for run in (drop_repeated_lines, similarity_groups, drop_repeated_passages, lambda d: mix_sources(d, [1]), lambda d: with_next(d, ["text"])):
        assert run(empty).count() == 0
    assert learn_languages(empty) == {}
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), 50).count() == 0
