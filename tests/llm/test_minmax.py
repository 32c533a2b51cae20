"""Near-duplicate documents, against a comparison of all pairs."""

import random
import re

import pytest

from commentlens.llm import minmax


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """Word runs of a text; only A-Z are lowered, and only ASCII white space separates words."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each document."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in texts}


def made_up_texts() -> list[str | None]:
    """Copies, chains of edits, and texts of few or no words."""
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    out = [None, "", " \t\n", "One", "one", "one two", "ONE\x0btwo", "É", "é", "one two", "two one"]
    for size in (12, 60, 300):
        words = text(size)
        for _ in range(12):  # each differs a little from the one before
            out.append(" ".join(words))
            words = words.copy()
            words[draw.randrange(size)] = draw.choice(vocabulary)
    return out + [out[-1].upper(), out[-1]] + [" ".join(text(50)) for _ in range(20)]


@pytest.mark.parametrize(("size", "block"), [(2, 2000), (5, 2000), (2, 3)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(minmax, "BLOCK", block)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, band string").repartition(4)
    found = minmax.near_duplicates(docs, words=size, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(texts, size, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_null_keys_are_kept_and_link_with_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (8, "a b c"), (8, "a b c")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in minmax.near_duplicates(docs, words=2).collect())
    assert found == [(0, None, True), (7, 7, True), (8, 7, False), (8, 7, False)]


def test_empty_table(spark):
    assert minmax.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
