"""Each corpus operator on small made-up rows, against plain Python or stated answers.

The personal data, toxic words and web addresses here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabcarbon.llm import near_duplicates, repeated_passages, toxicity
from cabcarbon.llm.components import connected_components
from cabcarbon.llm.decontamination import find_leaks
from cabcarbon.llm.license_scan import scan_licenses, template_table
from cabcarbon.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from cabcarbon.llm.packing import make_plan, pack_documents
from cabcarbon.llm.personal_data import find_personal_data, redact_personal_data
from cabcarbon.llm.quality_rules import judge_quality
from cabcarbon.llm.queries import tokenizer_description
from cabcarbon.llm.repeated_passages import FmIndex, WaveletMatrix, remove_repeated_passages
from cabcarbon.llm.toxicity import Swaps, score_toxicity, word_features
from cabcarbon.llm.url_filter import filter_urls, target_of
from cabcarbon.llm.words import split_words, text_slices

SYLLABLES = ["ba", "do", "ki", "lu", "me", "na", "po", "ri", "su", "ta", "vé", "zo"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Prose, near and exact copies, shared passages, repeated rows, and odd texts."""
    base = [prose(seed, 40 + 13 * seed) for seed in range(12)]
    passage = prose(99, 60)
    rows = list(enumerate(base))
    rows += [(20, base[3]), (21, base[3].upper()), (22, base[5] + " more words here"), (23, "start " + base[5])]
    rows += [(30, base[1] + " " + passage), (31, passage + "\n" + base[2]), (32, prose(98, 30) + "\t" + passage + " end")]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, "One"), (45, "two words"), (46, "   x")]
    rows += [(50, "x" * 30_000), (51, "again " * 3000), (3, base[3])]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The rows with extra columns that carry names used inside the operators."""
    rows = [(i, text, "a", 1, 2) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component long, word int").repartition(3)


EMPTY = "doc_id long, text string"


def test_words_match_a_regular_expression(texts):
    column = pa.array([text for _, text in texts], pa.string())
    found, names = [], {}
    for part in text_slices(column, 5000):
        words = split_words(part)
        for start, end, owner, name in zip(words.starts, words.ends, words.owner, words.hashes, strict=True):
            word = part.data[start:end].tobytes().decode()
            found.append((part.first + owner, word))
            assert names.setdefault(word, name) == name
    assert found == [(row, word) for row, (_, text) in enumerate(texts) for word in words_of(text)]
    assert len(set(names.values())) == len(names)


def test_components(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 460)] + [(7, None)]
    part = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in edges:
        if b is not None:
            whole = part[a] | part[b]
            part.update(dict.fromkeys(whole, whole))
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {node: min(part[node]) for a, b in edges if b is not None for node in (a, b)}


def similar(a: set, b: set) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_match_all_pairs(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    sets = {}
    for i, text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: {i} for i in sets}
    for i in sets:
        for j in sets:
            if similar(sets[i], sets[j]) and part[i] is not part[j]:
                whole = part[i] | part[j]
                part.update(dict.fromkeys(whole, whole))
    rows = group_near_duplicates(documents).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(sets[i]), min(part[i])) for i in sets}
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(whole) for whole in part.values()})
    assert group_near_duplicates(spark.createDataFrame([], EMPTY)).count() == 0


def test_documents_that_share_a_passage_only_are_not_compared(spark, monkeypatch):
    # The order of shingles does not know the passage as common, as in a corpus with very many of them.
    monkeypatch.setattr(near_duplicates, "COMMON_SHINGLES", 0)
    rows = [(i, f"{prose(99, 10)} {prose(i, 160)}") for i in range(8)] + [(20, prose(20, 160)), (21, prose(20, 158))]
    firsts = near_duplicates.signatures(spark.createDataFrame(rows, EMPTY)).withColumnRenamed("first", "keys")
    assert sorted(r.doc_id for r in near_duplicates.with_enough_matches(firsts).collect()) == [20, 21]


def test_most_near_copies_are_found_without_counting_their_matches(spark):
    # Made-up texts: 40 that are alone, and 40 with a copy that lacks the last words.
    rows = [(i, prose(i, 160)) for i in range(80)] + [(100 + i, prose(i, 156)) for i in range(40)]
    firsts = near_duplicates.signatures(spark.createDataFrame(rows, EMPTY)).withColumnRenamed("first", "keys")
    copied = {*range(40), *range(100, 140)}
    found = {r.doc_id for r in near_duplicates.with_equal_ends(firsts).collect()}
    assert found <= copied and len(found) > 40
    assert {r.doc_id for r in near_duplicates.with_enough_matches(firsts).collect()} == copied


def test_repeated_passages_match_all_windows(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_REGIONS", 1)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 500)
    seen, expected = set(), {}
    for i, text in sorted(dict(texts).items()):
        words = words_of(text)
        covered = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            covered |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(word for place, word in enumerate(words) if place not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    rows = remove_repeated_passages(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(texts)
    assert remove_repeated_passages(spark.createDataFrame([], EMPTY)).count() == 0


def test_index_finds_what_a_scan_finds():
    text = np.append(np.random.default_rng(1).integers(1, 4, 299), 0)
    matrix = WaveletMatrix(text, 4)
    places = np.arange(301)
    for value in range(1, 4):
        assert (matrix.count(np.full(301, value), places) == np.concatenate([[0], np.cumsum(text == value)])).all()
    live, first = FmIndex(text).repeated(np.arange(295), 5)
    windows = [tuple(text[k : k + 5]) for k in range(295 + 1)]
    count = Counter(windows)
    assert {k: windows.index(windows[k]) for k in range(295) if count[windows[k]] > 1} == dict(zip(live, first, strict=True))


def test_leaks(spark):
    item = prose(5, 45)
    changed = item[:50] + "#" + item[51:90] + item[91:]
    rows = [(1, prose(6, 80) + " " + item + " " + prose(7, 9)), (2, prose(8, 200)), (3, changed.upper()), (4, None), (5, "")]
    rows += [(6, "é " + item[: len(item) * 2 // 3]), (7, " ".join(item.split()[:8]))]
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, "not there"), (12, None)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, EMPTY), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (3, 10), (6, 10)]
    whole = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][whole.start : whole.end] == item and whole.edits == 0
    assert find_leaks(spark.createDataFrame(rows, EMPTY), benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_equal_a_plain_search(spark):
    items = [(1, "Which river is the longest?"), (2, "ba do"), (3, "ba"), (4, "é!"), (5, "?!"), (6, ""), (7, "Ki, lu"), (8, "lu ba ki do me")]
    draw = random.Random(4)
    rows = [(i, "".join(draw.choice(["ba", "do", "ki", "lu", "é", "É"]) + draw.choice([" ", "", ", "]) for _ in range(40))) for i in range(60)]
    rows += [(60, "which river -- is the LONGEST"), (61, "which river is the longestt"), (62, None), (63, "ba"), (64, "lu ba ki do me" * 2)]

    def plain(text: str | None) -> str:
        return " " + " ".join(re.findall("[a-z0-9é]+", (text or "").lower())) + " "

    expected = {(i, item) for i, text in rows for item, short in items if plain(short).strip() and plain(short) in plain(text)}
    found = find_leaks(spark.createDataFrame(rows, EMPTY), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.short_item and r.edits == 0 for r in found)
    texts = dict(rows)
    assert all(plain(texts[r.doc_id][r.start : r.end]).startswith(plain(dict(items)[r.item_id])) for r in found)


def test_leaks_of_parts_wherever_they_start(spark):
    item = prose(77, 70).replace("é", "e")
    rows = []
    for start in range(0, len(item) - 70, 19):
        part = item[start : start + 70].strip()
        changed = part[:20] + "7" + part[21:45] + "77" + part[45:]
        rows += [(len(rows) + place, f"{prose(start, 30)} {text} {prose(start + 1, 20)}") for place, text in enumerate((part, changed))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, EMPTY), benchmark).collect()
    assert sorted(r.doc_id for r in found) == [doc_id for doc_id, _ in rows]


def test_leaks_in_neighbouring_rows(spark):
    item = prose(5, 16)
    rows = [(place, item) for place in range(10)] + [(10, prose(6, 30) + " " + item), (11, item + " " + prose(7, 30))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, EMPTY).coalesce(1), benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(12))


def test_personal_data(spark):
    text = "é write a.b@mail.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 and +1 (017) 555-7713. tel (017) 555-7714"
    rows = [(1, text), (2, None), (3, "in 1999 we had 4111111111111112 of them"), (4, "a" * 50_000 + "@"), (4, "x@y.z")]
    documents = spark.createDataFrame(rows, EMPTY)
    found = sorted(find_personal_data(documents).collect(), key=lambda r: (r.doc_id, r.spans))
    assert [found[0][name] for name in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 1]
    spans = [span.split(":") for span in found[0].spans.split(",")]
    assert [(kind, text[int(a) : int(b)]) for kind, a, b in spans] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (017) 555-7713"), ("phone", "(017) 555-7714"),
    ]
    assert [r.spans for r in found[1:]] == ["", "", "", "email:0:5"]
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    hidden = {r.text for r in redact_personal_data(documents).collect()}
    assert "[email]" in hidden and None in hidden and not any("555" in (t or "") for t in hidden)


def test_packing_is_exact_and_tight(spark, documents, texts):
    description = tokenizer_description()
    tokenizer = Tokenizer.from_str(description)
    rows = pack_documents(documents, description).collect()
    expected = Counter()
    for i, text in [*texts]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            expected[i, start // 2048, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.15 * -(-sum(filled.values()) // 2048) + 1


def test_plan_stays_near_the_bound():
    draw = random.Random(2)
    counts = Counter(min(2048, int(draw.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = make_plan(dict(counts), 2048, 24)
    assert plan.sequences <= 1.03 * sum(length * count for length, count in counts.items()) / 2048


def test_toxicity(spark):
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, prose(i, 30) + (" you vermin" if toxic else "") + (" women spoke" if i % 3 == 0 else "")))
        labels.append((i, int(toxic)))
    rows += [(1000, "Such VERMIN! all of them"), (1001, "the men spoke"), (1002, None)]
    scores = score_toxicity(spark.createDataFrame(rows, EMPTY), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in scores.collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].predicted for i in (1000, 1001, 1002)] == [1, 0, 0]
    assert sum(found[i].predicted == label for i, label in labels) >= 395
    none = score_toxicity(spark.createDataFrame(rows, EMPTY), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in none.collect()} == {0}


@pytest.mark.parametrize("group,other", [("women", "men"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres")])
def test_penalty_brings_scores_of_swapped_texts_together(spark, monkeypatch, group, other):
    # Made-up labels that are unfair to one group: most toxic texts mention it.
    rows, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        named = group if toxic and i % 4 else other if i % 2 else ""
        rows.append((i, f"{prose(i, 20)} {named}" + (" vermin" if toxic and i % 5 else "")))
        labels.append((i, int(toxic)))
    rows += [(1000, f"ba do {group} ki"), (1001, f"ba do {other} ki")]
    documents, labelled = spark.createDataFrame(rows, EMPTY), spark.createDataFrame(labels, "doc_id long, toxic int")

    def gap() -> float:
        score = {r.doc_id: r.score for r in score_toxicity(documents, labelled).where("doc_id >= 1000").collect()}
        return abs(score[1000] - score[1001])

    fair = gap()
    monkeypatch.setattr(toxicity, "COUNTERFACTUAL_WEIGHT", 0.0)
    assert fair < 0.5 * gap()


def test_swapped_groups():
    for texts, others in zip(text_slices(pa.array(["the women left"])), text_slices(pa.array(["the men left"])), strict=True):
        features, _, hashes = word_features(texts)
        assert (Swaps().swapped(features, hashes) == word_features(others)[0]).all()


def test_quality(spark):
    good = [(i, prose(i, 60)) for i in range(60)]
    bad = [(100 + i, "*** ".join(prose(i, 60).split())) for i in range(20)]
    odd = [(200, None), (201, "short text"), (202, "say it again now please " * 9), (203, "a#b\n" + prose(1, 12) + "\n\na#b\n \n")]
    found = judge_quality(spark.createDataFrame(good + bad + odd, EMPTY), spark.createDataFrame(good, EMPTY)).collect()
    rows = {r.doc_id: r for r in found}
    assert all(rows[i].kept for i, _ in good) and not any(rows[i].kept for i, _ in bad)
    assert [rows[i].base_failed for i in (200, 201, 202, 203)] == [True, True, True, False]
    assert (rows[203].n_words, rows[203].n_symbols, rows[203].n_dup_lines, rows[203].n_repeat_words) == (14, 2, 1, 0)
    assert rows[202].n_repeat_words == 45 and rows[203].word_chars == len("".join(words_of(odd[3][1])))


def test_licenses(spark):
    rows = [(1, "a MIT-License b\nthe Mit license"), (2, None), (3, "GNU General Public License, version 3"), (4, "mit licensed, é")]
    rows += [(5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."), (5, "none")]
    found = scan_licenses(spark.createDataFrame(rows, EMPTY), template_table(spark)).collect()
    values = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found if r.doc_id < 5)
    assert values == [
        (1, 7, 2, 1, 5, "mit", "mit"), (2, 0, 0, None, None, "", ""), (3, 6, 1, 1, 1, "gpl", "gpl"), (4, 3, 0, None, None, "", ""),
    ]
    assert sorted(r.labels for r in found if r.doc_id == 5) == ["", "mit"]


def test_licenses_in_runs_of_words(spark):
    notice = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    apart = f"all {prose(1, 30)} rights {prose(2, 30)} reserved"
    rows = [(place, f"{prose(3, 20 + place)} {notice} {prose(4, 9)}") for place in range(40)]
    rows += [(40, apart), (41, prose(5, 50) + " All rights\nare reserved.")]
    found = scan_licenses(spark.createDataFrame(rows, EMPTY), template_table(spark)).collect()
    assert {r.doc_id: r.labels for r in found} == {**dict.fromkeys(range(40), "bsd"), 40: "", 41: "proprietary"}


def test_url_filter(spark):
    pages = [
        (1, "http://a.net/x?utm_source=q#t", "<link rel='canonical' href='http://b.com/de/1'>"),
        (2, "https://b.com/de/1/", ""),
        (3, "http://c.net/", '<META http-equiv="refresh" content="0; url=/y">'),
        (4, "http://c.net/y", '<link href="//b.com/fr/2" rel="canonical">'),
        (5, None, None),
        (6, "nothing", ""),
        (7, "HTTP://www.B.com/de/?x", None),
        (8, "https://a.net/x", ""),
        (8, "https://a.net/x", ""),
    ]
    rules = [("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b.com", "/de/1", "block")]
    rules = spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found if r.rule) == [
        (2, "b.com", "/de/1/", "b.com/de/1", "block"),
        (7, "www.b.com", "/de/", "com/de/", "block"),
    ]
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 7, 8} and len(found) == len(pages)


def test_relative_links(spark):
    targets = {
        "next.html": "http://r.net/a/b/next.html", "?id=3": "http://r.net/a/b/start?id=3", "../x": "http://r.net/a/x",
        "./y/../z?u=http://q.net/": "http://r.net/a/b/z?u=http://q.net/", "../../../w": "http://r.net/w", "/v/": "http://r.net/v/",
        "//s.net/t": "http://s.net/t", "https://s.net/t": "https://s.net/t", "#top": None, "mailto:x@r.net": None,
    }
    links = spark.createDataFrame([(link, "r.net", "/a/b/start") for link in targets], "link string, host string, path string")
    assert {r.link: r.target for r in links.select("link", target_of(links.link, links.host, links.path).alias("target")).collect()} == targets
    pages = [
        (1, "http://r.net/a/b/start", '<meta http-equiv="refresh" content="0; url=next.html">'),
        (2, "http://r.net/a/b/next.html", '<link rel="canonical" href="../x">'),
        (3, "http://r.net/a/x", ""),
        (4, "http://r.net/x", ""),
    ]
    rules = spark.createDataFrame([("r.net", "/a/b/start", "block")], "rule_host string, rule_path string, verdict string")
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3}


def test_fewest_links_keep_groups_together():
    links = np.array([[5, 9], [9, 5], [7, 7], [9, 2], [3, 4], [4, 3], [5, 2]])
    assert sorted(map(tuple, near_duplicates.fewest_links(links).tolist())) == [(2, 5), (2, 9), (3, 4)]
    assert near_duplicates.fewest_links(np.zeros((0, 2), np.int64)).shape == (0, 2)


def test_similar_sets_share_one_of_few_keys():
    draw = np.random.default_rng(1)
    for size in (1, 4, 5, 30, 99, 400):
        for larger in range(size, size * 5 // 4 + 1, max(size // 20, 1)):
            common = -(-80 * (size + larger) // 180)
            if common > size:
                continue
            shingles = draw.integers(0, 2**63, size + larger - common, dtype=np.uint64)
            sets = shingles[:size], np.concatenate([shingles[:common], shingles[size:]])
            owner, counts = np.repeat([0, 1], [size, larger]), np.array([size, larger])
            text, keys = near_duplicates.equal_parts(owner, np.concatenate(sets), counts)
            assert len(np.intersect1d(keys[text == 0], keys[text == 1]))
            assert (np.bincount(text) <= counts / 2 + 2).all()
