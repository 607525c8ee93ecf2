"""Near duplicates found by paired minhash keys, against comparing all documents."""

import random
import re

import pytest

from cabcarbon.llm import tensored_duplicates
from cabcarbon.llm.tensored_duplicates import link_near_duplicates

SCHEMA = "doc_id long, text string, keys string, component string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_groups(rows, percent=85):
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if x == old else x for doc, x in group.items()}
    return sorted((doc, len(sets[doc]), group[doc]) for doc, _ in rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, many copies with some words changed, and odd ones."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    bases = [draw.choices(words, k=draw.choice([60, 150, 400])) for _ in range(15)]
    out = []
    for number in range(220):
        text = list(bases[number % 15 if number % 3 else 0])
        for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
            text[draw.randrange(len(text))] = "changed" + str(draw.randrange(1000))
        out.append((number + 5, " ".join(text)))
    odd = [None, "", " \n", "one", "ONE", "two words", "x" * 40_000, "again " * 4000, "again " * 4001]
    return out + [(900 + i, text) for i, text in enumerate(odd)] + [out[3]]


@pytest.mark.parametrize("size", [1_000_000, 9_000])
def test_groups_equal_comparing_all(spark, rows, monkeypatch, size):
    """Also when groups are too large for one task."""
    monkeypatch.setattr(tensored_duplicates, "TASK_SHINGLES", size)
    documents = spark.createDataFrame([(doc, text, "k", None) for doc, text in rows], SCHEMA).repartition(4)
    found = link_near_duplicates(documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


def test_no_documents(spark):
    assert link_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
