"""Token ranks, source divergence and spelling variants against brute force and the tokenizer library.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourscope.llm import byte_tokens, spelling
from hourscope.llm.byte_tokens import ByteTokens, RankedTokenizer, read_ranks
from hourscope.llm.divergence import source_divergence
from hourscope.llm.perfect_hash import PerfectHash
from hourscope.llm.spelling import letter_runs, spelling_variants

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def odd_texts():
    rnd = random.Random(5)
    signs = " '  \n\t 　srtevlmdXé中1٣\U0001f600.!,\x1c\x85"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randrange(30))) for _ in range(3000)]
    return ["", "x" * 5000, *texts, "".join(chr(c) for c in range(0x3000)), "it's 'they'll' 've'd", "", "end \n "]


def test_perfect_hash_finds_its_keys_and_nothing_else():
    rnd = random.Random(1)
    keys = list({bytes(rnd.randrange(97, 103) for _ in range(rnd.randrange(1, 9))) for _ in range(3000)} | {b""})
    asked = keys + [k + b"!" for k in keys] + [b"?" * 50]
    lengths = np.array([len(k) for k in asked])
    table = PerfectHash(keys)
    found = table.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == list(range(len(keys))) + [-1] * (len(keys) + 1)
    assert sorted(table.order.tolist()) == list(range(len(keys)))
    with pytest.raises(ValueError):
        PerfectHash([b"a", b"a"])


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_ids_equal_the_tiktoken_library(ranks_path, monkeypatch, block):
    import tiktoken

    monkeypatch.setattr(byte_tokens, "BLOCK", block)
    ranks = read_ranks(ranks_path)
    known = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    own, texts = ByteTokens(ranks), odd_texts()
    packed = list(own.encode(texts))
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [known.encode_ordinary(t) for t in texts]
    assert [own.decode(p) for p in packed] == [t.encode() for t in texts]


def test_ranked_tokenizer_on_a_table(spark, ranks_path):
    tokens = RankedTokenizer(spark, ranks_path)
    rows = [(1, None), (2, ""), (3, "the cat's naïve \U0001f600"), (3, "the cat's naïve \U0001f600")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("ids", tokens.encode(F.col("text")))
    got = df.withColumn("back", tokens.decode(F.col("ids"))).orderBy("id").collect()
    assert [bytes(r.back).decode() for r in got] == [t or "" for _, t in rows]
    assert got[0].ids == b"" and got[2].ids == got[3].ids
    assert df.filter("id < 0").count() == 0


def test_vocabulary_without_every_byte_is_refused():
    with pytest.raises(ValueError):
        ByteTokens({b"a": 0})


def plain_divergence(docs, least, top):
    found, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        found[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]
        counts = {s: {t: found[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}

        def shares(count):
            return {t: 1 + 1_000_000_000 * (n + 2) // (sum(count.values()) + 2 * len(kept)) for t, n in count.items()}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(p[s][t], q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda i: (i[0], i[1].encode()))[:top])):
                rows |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


def test_divergence_equals_brute_force(spark):
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in "abcdé" for b in ("x", "Y", "zz", "ü")]
    docs = [
        (" ".join(rnd.choices(words, k=rnd.randrange(25))), rnd.choice(["en", "fr", None]), rnd.choice(["s1", "s2", "s3", None]))
        for _ in range(200)
    ]
    docs += [(None, "en", "empty"), ("", "lonely", "one"), ("1 2 3", "quiet", "a"), ("same", "quiet", "b")] + docs[:9]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, source string, number int, share int")
    got = source_divergence(df, least_documents=5, top=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(docs, 5, 4)
    assert source_divergence(df.filter("number > 1")).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("crowd", [2, 1000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    rnd = random.Random(4)
    used = Counter({"".join(rnd.choices("abcé", k=rnd.randrange(4, 8))): rnd.choice([2, 3, 4, 9, 30, 200]) for _ in range(350)})
    rows = [(w,) for w, n in used.items() for _ in range(n)] + [(None,), ("",)]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    words = {w: n for w, n in used.items() if len(w) >= 5 and n >= 3}
    assert set(got) == set(words)
    forms = {}
    for word, n in words.items():
        others = [o for o in words if near(word, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(others), forms[word])
        assert got[word].form_n == words.get(forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_spelling_variants_of_no_words(spark):
    df = spark.createDataFrame([("Été ÉTÉ a1b",), (None,)], "text string")
    runs = df.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    assert sorted(r.word for r in runs.collect()) == sorted(["Été", "ÉtÉ", "a", "b"])
    assert spelling_variants(runs).count() == 0
