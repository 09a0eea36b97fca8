"""The whole pipeline on small tables built here, against what each stage should leave."""

import random

import pytest

import corpus_pipeline

ITEM = "The river froze early that year, and nobody in the village could remember a colder night."
#: Named like the columns that operators add, all but the last stage's.
EXTRA = ("size", "severity", "grade", "toxic", "kept", "class_id", "leaks", "copies", "target", "row", "id")


def _prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("oak elm ash fir yew bay box fig may rue tea hop rye oat pea bee ant".split()) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: every fourth one holds an insult, some are copies, some hold the benchmark's item."""
    texts = {i: f"{_prose(i)} {'you zorkhead ' * (i % 4 == 0)}{_prose(-i - 1)}" for i in range(160)}
    texts |= {200 + i: texts[1] for i in range(5)} | {210: texts[2] + " end", 211: f"{_prose(500)} {ITEM} {_prose(501)}", 212: None}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "ab"[i % 2], *[f"{c}-{i}" for c in EXTRA]) for i, t in texts.items()]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    tables = {
        "documents": spark.createDataFrame(rows, schema),
        "labels": spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_stage_leaves_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    gone = [{i for i in range(160) if i % 4 == 0}, {200, 201, 202, 203, 204, 210}, {211}]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        left -= dropped
        assert sorted(r.doc_id for r in kept.collect()) == sorted(left), name
        docs = docs.filter(docs.doc_id.isin(*left))


def test_the_result_is_whole_and_keeps_columns_of_any_name(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r[c] == f"{c}-{r.doc_id}" for r in rows for c in EXTRA)
    assert not {r.doc_id for r in rows} & ({i for i in range(160) if i % 4 == 0} | {200, 201, 202, 203, 204, 210, 211})
    places = sorted((r.slot, r.shard) for r in rows)
    shards = corpus_pipeline.jobs.SHARDS
    assert places == [(i // shards, i % shards) for i in range(len(rows))]


def test_no_documents_give_none(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
