"""Near duplicates, repeated lines, fingerprints and benchmark leaks against plain Python versions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from paddock.functions.components import connected_components
from paddock.llm import near_duplicates
from paddock.llm.decontamination import find_leaks
from paddock.llm.fingerprints import GRAM, WINDOW, as_text, kept_positions, likeness, winnow
from paddock.llm.line_dedup import drop_repeated_lines
from paddock.llm.near_duplicates import near_duplicate_groups
from paddock.functions.scratch import Scratch

WORDS = [f"w{i}" for i in range(300)]


def shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                    low = min(root[a], root[b])
                    root[a] = root[b] = low
                    changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize(("block", "shingles"), [(1000, 1 << 22), (6, 1 << 22), (1000, 900)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One Two"), (904, "one two"), (905, "One two three"), (906, "É é")]
    for i in range(60):
        words = rng.choices(WORDS, k=rng.choice([6, 30, 120, 400]))
        rows.append((i * 10, " ".join(words)))
        for copy in range(rng.choice([0, 1, 4, 9])):
            for _ in range(rng.choice([0, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((i * 10 + copy + 1, " ".join(words).upper() if copy == 1 else " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, doc string, tokens int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows)


def test_large_group_of_edited_copies_is_one_component(spark):
    rng = random.Random(6)
    base = rng.choices(WORDS, k=150)
    rows = []
    for i in range(2300):  # more than one comparison holds
        words = list(base)
        words[rng.randrange(150)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_leaves_with_the_same_members_are_visited_as_one(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    leaves = [(leaf, 5, doc, 1) for leaf in range(12) for doc in [*range(40), 100 + leaf]]
    components = spark.createDataFrame([(doc, 0) for doc in range(40)], "vertex long, component long")
    groups = {}
    for r in near_duplicates._across_blocks(spark.createDataFrame(leaves, "leaf long, blocks int, doc long, n_shingles long"), components).collect():
        groups.setdefault(r.leaf, set()).add(r.doc)
    met = {(a, b) for docs in groups.values() for a in docs for b in docs}
    assert met >= {(100 + leaf, doc) for leaf in range(12) for doc in range(40)}
    assert sum(map(len, groups.values())) < 200  # each leaf on its own would take 12 * 41 and more


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.vertex: r.component for r in connected_components(edges, Scratch(spark)).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("ab é", k=rng.randint(6, 9))) for _ in range(50)]
    rows = [(0, None), (1, ""), (2, "\n\n")]
    for i in range(3, 70):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line, at = rng.choice(base), rng.randrange(6)
            lines.append(line[:at] + rng.choice(["", "a", "z"]) + line[at + rng.randint(0, 1):])
        rows.append((i, "\n".join(lines)))
    want, seen = {}, []
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            repeated = len(line) >= 5 and any(one_edit(line, other) for other in seen)
            if len(line) >= 5:
                seen.append(line)
            if not repeated:
                kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, place int")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs, min_chars=5).collect()} == want


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    rows = [(1, "Menu\n\n \nx"), (2, "Menu\n\n \nMenus\ny\nx"), (3, "é\né\n")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("Menu\n\n \nx", 4, 0), 2: ("\n \nMenus\ny", 6, 2), 3: ("é\n", 3, 1)}


def test_winnowing_keeps_rightmost_minima_and_finds_shared_passages(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(GRAM + WINDOW - 1))
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 60))) + " " + passage + " " + " ".join(rng.choices(WORDS, k=40)))
            for i in range(20)]
    rows += [(100, None), (101, ""), (102, "two words"), (103, "a " * 40), (104, "x" * 500)]
    docs = spark.createDataFrame(rows, "id int, text string").withColumn("kept", winnow(F.col("text")))
    got = {r.id: r for r in docs.select("*", kept_positions(F.col("kept")).alias("at"), as_text(F.col("kept")).alias("shown")).collect()}
    assert got[100].kept == got[101].kept == [] and len(got[102].kept) == 1 and got[104].kept
    assert got[103].at == list(range(WINDOW - 1, 36))  # all grams are equal: each window keeps its last
    first = {v >> 22 for v in got[0].kept}
    for i in range(1, 20):
        assert first & {v >> 22 for v in got[i].kept}
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.id") <= F.col("b.id"))
    near = {(r.x, r.y): r.near for r in pairs.select(
        F.col("a.id").alias("x"), F.col("b.id").alias("y"), likeness(F.col("a.kept"), F.col("b.kept")).alias("near")).collect()}
    assert near[0, 0] == near[100, 101] == 1 and near[101, 102] == 0 and 0 < near[0, 1] < 1


QUESTION = "In the old town market John bought 12 apples and 5 kg of flour, then John walked 3 miles to see Mary before lunch."


@pytest.mark.parametrize(("text", "kind"), [
    ("Intro. " + QUESTION + "\nMore.", "verbatim"),
    ("So. " + QUESTION.replace("John", "Peter").replace("12", "40").replace("3 miles", "7 km"), "reworded"),
    ("In the old town market nobody bought any apples before lunch.", None),
    (QUESTION[:40], None), ("", None), (None, None)])
def test_benchmark_questions_are_found_with_other_values(spark, text, kind):
    docs = spark.createDataFrame([(1, text, 5)], "doc_id int, text string, item int")
    items = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None), (9, "too short")], "item_id int, text string")
    assert [r.kind for r in find_leaks(docs, items).collect()] == ([kind] if kind else [])


@pytest.mark.parametrize(("extra", "kind"), [("", "verbatim"), ("gladly ", "reworded")])
def test_copy_among_versions_with_other_values_is_found(spark, extra, kind):
    versions = [QUESTION.replace("John", name).replace("12", str(n)).replace("Mary", other).replace("5 kg", f"{n} kg").replace("3", str(n))
                for n, name, other in [(40, "Peter", "Ruth"), (51, "Frank", "Emma"), (62, "Oscar", "Jane")]]
    copy = QUESTION.replace("then John", f"then {extra}John")
    docs = spark.createDataFrame([(1, "\n".join([*versions[:2], copy, versions[2]]))], "doc_id int, text string")
    items = spark.createDataFrame([(7, QUESTION)], "item_id int, text string")
    assert [(r.item_id, r.kind) for r in find_leaks(docs, items).collect()] == [(7, kind)]


def test_values_that_do_not_match_up_are_no_leak(spark):
    item = "Ask Ann about it, then Ann told Ann that Ann and Ann were Ann again, so Ann left."
    names = iter("Bea Cid Dan Eve Fay Gus Hal".split())
    other = re.sub("Ann", lambda _: next(names), item)
    frame = lambda text: spark.createDataFrame([(1, text)], "doc_id int, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert find_leaks(frame(item.replace("Ann", "Zoe")), items).count() == 1
    assert find_leaks(frame(other), items).count() == 0


ANNA = "Anna has 12 red marbles in a small box. Anna gives 5 of them to her best friend. Anna then wants to know how many are left."


@pytest.mark.parametrize(("text", "found"), [
    ("Try this. " + ANNA.replace("Anna", "Boris").replace("12", "31").replace("5", "8"), {(1, "reworded")}),
    ("Quiz: what is the tallest living animal? Answer below.", {(2, "verbatim")}),
    ("Quiz: what is the tallest building in town?", set()),
    ("Codes: 12 7 Lima Oslo 44 90 Rome 3 15 done", {(3, "verbatim")}),
    ("Codes: 12 7 Lima Oslo 44 90 Rome 3 16 done", set()),
    ("Boris has 31 red marbles and a bicycle. Boris likes his bicycle more than his marbles, which he gives away.", set()),
    ("", set()), (None, set())])
def test_renamed_and_short_questions_are_found(spark, text, found):
    items = [(1, ANNA), (2, "What is the tallest living animal?"), (3, "12 7 Lima Oslo 44 90 Rome 3 15"), (4, "yes"), (5, None)]
    docs = spark.createDataFrame([(1, text), (2, "Nothing to see here.")], "doc_id int, text string")
    got = find_leaks(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.item_id, r.kind) for r in got.collect()} == found and find_leaks(docs.limit(0), docs.toDF("item_id", "text")).collect() == []
