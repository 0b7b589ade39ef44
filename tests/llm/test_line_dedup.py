"""Repeated lines against the plain edit distance.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from hourscope.llm.line_dedup import CROWD, drop_repeated_lines, index_keys, marks, probe_keys, within_edits


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def near(a, b, edits=3):
    """Whether two lines differ by at most ``edits`` words, and by one in five of the shorter at most."""
    a, b = a.split(), b.split()
    return plain_distance(a, b) <= min(edits, min(len(a), len(b)) // 5)


def words(n, rnd, size=300):
    return [f"w{rnd.randrange(size)}" for _ in range(n)]


def edited(line, times, rnd):
    """The line with some words inserted, deleted or replaced."""
    line = list(line)
    for _ in range(times):
        at = rnd.randrange(len(line) + 1)
        line[at : at + rnd.randrange(2)] = words(rnd.randrange(2), rnd)
    return line


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, places string")


def removed(df):
    return {r.doc_id for r in df.filter("n_removed > 0").collect()}


def test_banded_distance_is_the_plain_one():
    rnd = random.Random(1)
    for _ in range(3000):
        a = words(rnd.randrange(14), rnd, size=4)
        b = edited(a, rnd.randrange(6), rnd) if rnd.random() < 0.7 else words(rnd.randrange(14), rnd, size=4)
        edits = rnd.randrange(1, 5)
        assert within_edits(a, b, edits) == (plain_distance(a, b) <= edits), (a, b, edits)


@pytest.mark.parametrize("edits", [1, 2, 3, 4])
def test_near_lines_meet_in_the_index(edits):
    rnd = random.Random(edits)
    met = 0
    for _ in range(4000):
        a = words(rnd.randrange(3, 40), rnd, size=rnd.choice([3, 300]))
        b = edited(a, rnd.randrange(1, edits + 1), rnd)
        a, b = sorted((a, b), key=len)
        if a != b and near(" ".join(a), " ".join(b), edits):
            met += 1
            assert set(index_keys(a, edits)) & set(probe_keys(b, edits)), (a, b)
    assert met > 1000


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_lines_differ_from_a_hub_alike(edits):
    rnd = random.Random(edits)
    for _ in range(6000):
        size = rnd.choice([3, 300])
        hub = words(rnd.randrange(5, 30), rnd, size=size)
        a = edited(hub, rnd.randrange(1, 8), rnd)
        b = edited(a, edits, rnd)
        (of_a, size_a), (of_b, size_b) = marks(a, hub, edits), marks(b, hub, edits)
        assert set(of_a) & set(of_b) or size_a + size_b <= 4 * edits, (hub, a, b)


def test_lines_go_as_by_brute_force(spark):
    rnd = random.Random(3)
    lines = [" ".join(words(rnd.randrange(1, 30), rnd)) for _ in range(60)]
    lines += [" ".join(edited(rnd.choice(lines).split(), rnd.randrange(4), rnd)) for _ in range(150)]
    rnd.shuffle(lines)
    expected = {i for i, b in enumerate(lines) if b and any(a == b or near(a, b) for a in lines[:i])}
    assert removed(drop_repeated_lines(documents(spark, list(enumerate(lines))))) == expected
    assert 30 < len(expected) < 180


def test_lines_of_a_crowd_go_as_by_brute_force(spark):
    rnd = random.Random(6)
    base, lines = words(40, rnd), []
    for _ in range(3 * CROWD):
        changed = list(base)
        for _ in range(rnd.randrange(1, 5)):
            changed[rnd.randrange(14, len(base))] = f"other{rnd.randrange(1000)}"
        lines.append(" ".join(changed))
    lines += [" ".join(edited(rnd.choice(lines).split(), 2, rnd)) for _ in range(CROWD)]
    expected = {i for i, b in enumerate(lines) if any(a == b or near(a, b) for a in lines[:i])}
    assert removed(drop_repeated_lines(documents(spark, list(enumerate(lines))))) == expected
    assert expected and len(expected) < len(lines)


def test_texts_keep_their_other_lines_and_columns(spark):
    line = "this line has ten words and is long enough today"
    rows = [
        (1, f"{line}\nshort one"), (2, f"short one\n{line} indeed\nshort two"), (3, f"{line}\n  {line}\nother"),
        (4, None), (5, ""), (6, "short three\n\n \n\n "), (None, line),
    ]
    got = drop_repeated_lines(documents(spark, rows))
    assert got.columns == ["doc_id", "text", "places", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.places, r.n_lines, r.n_removed) for r in got.collect()} == {
        1: (f"{line}\nshort one", "kept", 2, 0), 2: ("short two", "kept", 3, 2), 3: ("other", "kept", 3, 2), 4: (None, "kept", 0, 0),
        5: ("", "kept", 1, 0), 6: ("short three\n\n \n\n ", "kept", 5, 0), None: (line, "kept", 1, 0),
    }


def test_clashing_names_and_empty_tables(spark):
    rows = [(1, "a b c d e f", 7, 8), (2, "a b c d e g", 7, 8)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, id long, gone long"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, "a b c d e f", 7, 8, 1, 0), (2, "", 7, 8, 1, 1)]
    assert not drop_repeated_lines(documents(spark, [])).collect()


def test_one_run_serves_for_several_lengths():
    rnd = random.Random(9)
    asked = [len(probe_keys(words(n, rnd, size=10**9), 3)) for n in range(20, 60)]
    # Each length within reach has 4 to 8 runs of its own, 26 in all.
    assert max(asked) <= 16 and sum(asked) / len(asked) < 13


def test_words_that_are_parted_by_other_blanks_meet():
    a = "one two three\tfour five six seven eight nine ten".split()
    b = "one two three four five six seven eight nine other".split()
    assert set(index_keys(a, 3)) & set(probe_keys(b, 3))
    assert index_keys([], 3) == probe_keys([], 3) == probe_keys(a[:4], 3) == []
