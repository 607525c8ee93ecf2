"""The stages of the corpus pipeline on made-up documents: what each one drops or changes."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ba", "do", "ki", "lu", "me", "na"], k=draw.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose(100, 25)
    texts = {number: prose(number) for number in range(20)}
    texts |= {30: "too short", 31: "again and again " * 60, 32: None}  # poor
    texts |= {40: texts[3], 41: texts[4] + " more"}  # copies
    texts |= {50: f"{prose(50)} {item} {prose(51)}"}  # holds a benchmark item
    texts |= {60: f"{prose(60)} write to made.up@example.org today"}
    rows = [(doc, text, "en", "web", len(text or "")) for doc, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(doc, 1, 0) for doc in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = [], docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if number == 3:
            hidden = docs.where("doc_id = 60").first()
            assert "made.up@example.org" not in hidden.text and "[email]" in hidden.text and hidden.n_chars == len(hidden.text)
        assert number == 4 or docs.columns == columns
    good = set(range(20)) | {60}
    assert kept == [good | {40, 41, 50}, good | {50}, good, good, good]
    total = {r.sequence_id: r.total for r in docs.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "total").collect()}
    assert max(total.values()) <= 2048


def test_whole_run_and_no_documents(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == 21
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
