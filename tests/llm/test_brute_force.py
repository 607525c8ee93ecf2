"""Address verdicts and personal data against plain Python on random, made-up rows."""

import random
import re

from cabcarbon.llm import personal_data
from cabcarbon.llm.personal_data import (
    field_from_table, find_personal_data, is_card, is_ip, is_phone, labelled_examples, trained_field, written,
)
from cabcarbon.llm.url_filter import filter_urls

RULES = [("org", "/", "allow"), ("a.com", "/x", "block"), ("com", "/x/1", "allow"), ("b.net", "/", "block"), ("c.b.net", "/y", "allow")]


def rule_of(url):
    if "://" not in (url or ""):
        return None
    host, _, path = url.split("://", 1)[1].partition("/")
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and ("/" + path).startswith(r[1])]
    return max(fits, key=lambda r: (len(r[0] + r[1]), r[2] == "allow"), default=None)


def plain_verdicts(pages):
    group = {}
    for _, url, target in pages:
        for address in filter(None, (url, target)):
            group.setdefault(address, address)
        if url and target:
            old, new = group[url], group[target]
            group = {k: new if v == old else v for k, v in group.items()}
    out = []
    for page, url, _ in pages:
        own = rule_of(url)
        others = {rule_of(x)[2] for x, g in group.items() if url and g == group[url] and rule_of(x)}
        out.append((page, own and own[0] + own[1], own[2] if own else "block" if others == {"block"} else "allow"))
    return sorted(out, key=str)


def test_verdicts_on_random_link_graphs(spark):
    """Links often lead to addresses that are not pages here."""
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    for seed in range(3):
        draw = random.Random(seed)
        urls = [f"http://{host}/{path}" for host in ("a.com", "b.net", "c.b.net", "d.org", "e.de", "f.de", "g.com") for path in ("x", "x/1", "y", "z/2")]
        pages = [(i, draw.choice(urls[8:]), draw.choice(urls) if draw.random() < 0.4 else None) for i in range(25)] + [(99, None, None)]
        tag = ['<link rel="nofollow canonical" href="{}">', "<meta http-equiv=refresh content='0; url={}'>"]
        rows = [(i, url, target and draw.choice(tag).format(target), "clash") for i, url, target in pages]
        found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string, verdict string"), rules)
        assert sorted(((r.page_id, r.rule, r.verdict) for r in found.collect()), key=str) == plain_verdicts(pages)


PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
)


def test_patterns_equal_plain_expressions(spark):
    draw = random.Random(5)
    pieces = ["a@b.de", "x.y@", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 (170) 123-4567", "+1", "12", ".", " ", "-", "word", "é", "\n", "%"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(400)] + [None, "", "1 " * 30_000]
    found = find_personal_data(spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, spans string"))
    for row in found.collect():
        spans = [
            (kind, *match.span())
            for kind, (pattern, valid) in enumerate(PLAIN)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if valid(match.group())
        ]
        assert row.base_spans == written(spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in range(4)]


def test_runs_are_labelled_alike_alone_and_together(monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["555-123-4567", "99", "tel", "a@b.de", "12.5", "170", "1234567"], k=draw.randrange(1, 60))) for _ in range(80)]
    field = trained_field()
    together = personal_data.field_spans(texts, field)
    monkeypatch.setattr(personal_data, "WORDS_AT_ONCE", 1)
    assert together == [personal_data.field_spans([text], field)[0] for text in texts] and any(together)


def test_a_field_from_a_table_of_examples(spark):
    rows = [(text, written(spans)) for text, spans in labelled_examples(copies=3)]
    field = field_from_table(spark.createDataFrame(rows + [(None, None)], "text string, spans string"))
    documents = spark.createDataFrame([(1, "tel 555-123-4567 or write")], "doc_id long, text string")
    assert [r.spans for r in find_personal_data(documents, field).collect()] == ["phone:4:16"]
