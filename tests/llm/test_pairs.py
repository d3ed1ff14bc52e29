"""Near-duplicate documents and lines, against brute force."""

import random

import pytest

from loglens.llm.components import components
from loglens.llm.edits import distance_within
from loglens.llm.line_dedup import drop_repeated_lines, group_lines
from loglens.llm.near_duplicates import near_duplicate_stage, near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def varied(draw, text, most):
    out = list(text)
    for _ in range(draw.randrange(most + 1)):
        at = draw.randrange(len(out) + 1)
        out[at:at + draw.randrange(2)] = draw.choice(["", "a", "b"])
    return "".join(out)


def roots(items, linked):
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(items):
        for b in items[:i]:
            if linked(a, b):
                root[find(a)] = find(b)
    return {x: find(x) for x in items}


def same_partition(found, expected):
    pairs = {(found[x], expected[x]) for x in expected}
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_banded_distance_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(1500):
        a = "".join(draw.choices("abc", k=draw.randrange(12)))
        b = varied(draw, a, 4) if draw.random() < 0.6 else "".join(draw.choices("abc", k=draw.randrange(12)))
        for limit in (0, 1, 2, 5, 12):
            assert distance_within(a, b, limit) == min(edits(a, b), limit + 1)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), spark).collect()}
    assert {found.get(i, 0) for i in range(41)} == {0}
    assert {found.get(100 + i, 100) for i in range(20)} == {100}


def test_lines_group_as_edit_distance_says(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcdé中 ", k=draw.randrange(2, 30))) for _ in range(40)]
    lines = sorted({v for b in base for v in (b, varied(draw, b, 3), varied(draw, b, 3)) if v.strip()})
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    rows = group_lines(docs, spark).collect()

    def alike(a, b):
        return a != b and edits(a, b) <= min(2, min(len(a), len(b)) // 10)

    assert {lines[r.id]: r.links for r in rows} == {a: sum(alike(a, b) for b in lines) for a in lines}
    stay, expected = [], {}
    for line in lines:
        expected[line] = next((s for s in stay if alike(s, line)), line)
        stay += [line] * (expected[line] == line)
    key = {lines[r.id]: r.key for r in rows}
    assert {lines[r.id]: (r.group, r.kept) for r in rows} == {a: (key[b], a == b) for a, b in expected.items()}


def test_a_line_goes_only_for_one_alike_that_stays(spark, monkeypatch):
    chain = ["a" * n + "b" * (24 - n) for n in range(0, 12)]  # each is within two edits of the next two only
    docs = spark.createDataFrame(list(enumerate([*chain, "A.", "B.", "No.", "A."])), "doc_id long, text string")
    for few in (100, 0):  # settled in order, and by rounds
        monkeypatch.setattr("loglens.llm.line_dedup.FEW_LINKS", few)
        assert sorted(r.id for r in group_lines(docs, spark).where("kept").collect()) == [0, 3, 6, 9, 12, 13, 14]


def test_repeated_lines_go_but_the_first(spark):
    rows = [(1, "a fine long line\n\nsomething else here"), (2, "a fine long line!\nnew words entirely"), (3, None), (4, ""), (None, "a fine long line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, spark).collect()}
    assert found == {1: rows[0][1], 2: "new words entirely", 3: None, 4: "", None: ""}


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    out = []
    for _ in range(12):
        text = draw.choices(words, k=200)
        out.append(" ".join(text))
        for share in (2, 3, 30):  # so many words of a copy are replaced
            copy = list(text)
            for at in draw.sample(range(200), share):
                copy[at] = draw.choice(words)
            out.append(" ".join(copy))
    return out


def test_documents_group_as_shared_sequences_say(spark, corpus):
    def sequences(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    held = {t: sequences(t) for t in corpus}
    expected = roots(corpus, lambda a, b: len(held[a] & held[b]) >= 0.8 * len(held[a] | held[b]))
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = {corpus[r.id]: r.kept_id for r in near_duplicates(docs, spark).collect()}
    assert same_partition(found, expected)


def test_one_document_of_each_group_stays(spark, corpus):
    rows = [(5, corpus[0], "en", "s", 1), (3, corpus[0], None, "s", 1), (3, corpus[0], None, "s", 1), (9, corpus[1], "en", None, 1),
            (None, "few words", "en", "s", 1), (4, "few words", "en", "s", 1), (6, None, "en", "s", None), (7, "", "en", "s", 1), (8, "few other words", "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = near_duplicate_stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 8]
    assert near_duplicate_stage(spark, docs.limit(0), "").count() == 0
