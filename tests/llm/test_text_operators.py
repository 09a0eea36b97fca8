"""Line quality, texts for filling in the middle, and source divergence on small rows built here."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carefeed.llm import divergence, fill_in_middle, jobs, line_quality
from carefeed.llm.texts import bytes_of, slices

DOCS = "doc_id long, text string, lang string, source string"
LONG = "The lake was still. " * 3000 + "é" * 20_000 + "=" * 30_000


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, repeated and long texts, null keys, and columns named like results."""
    rows = [(1, None, "en", "a"), (1, None, "en", "a"), (2, "", None, None), (None, "one two", "en", None), (3, LONG, "en", "b")]
    rows += [(4, LONG, "en", "b"), (5, "é̈ 😀 \x00 \t\n\r\n", "", "c"), (6, "keeps <M> as it is", "en", "c"), (7, "<", "en", "c")]
    clash = ("units", "form", "formatted", "quality_score", "term", "docs", "row", "cut", "digest", "value", "rank", "n")
    return spark.createDataFrame(rows, DOCS).withColumns({name: F.lit("own") for name in clash})


def test_slices_cover_all_texts():
    texts = pa.array(["é" * n for n in (0, 5, 3, 40, 0, 1)] + [None])
    assert list(slices(texts, 16)) == [(0, 3), (3, 4), (4, 7)]
    data, offsets = bytes_of(texts.slice(1, 3))
    assert len(data) == 96 and offsets.tolist() == [0, 10, 16, 96]


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_cuts_equal_a_plain_count(unit):
    draw = random.Random(5)
    passage = "".join(draw.choice("ab é\n😀") for _ in range(4000))
    texts = [passage, "x" + passage * 3, "=" * 20_000, "", " lead", passage[:50], LONG]
    firsts, seconds = (np.array([draw.randrange(1 << 32) for _ in texts]) for _ in range(2))
    counter = fill_in_middle.UnitCounter(fill_in_middle.UNITS[unit])
    for _ in range(2):
        got = np.stack(counter.cut(pa.array(texts), [firsts, seconds]), axis=1)
        for text, a, b, (units, prefix, middle, prefix_bytes, middle_bytes) in zip(texts, firsts, seconds, got):
            if unit == "characters":
                begins = list(range(len(text)))
            else:
                begins = [i for i, c in enumerate(text) if c not in " \n" and (i == 0 or text[i - 1] in " \n")]
            cuts = sorted((a % (len(begins) + 1), b % (len(begins) + 1)))
            at = [0 if c == 0 else len(text) if c == len(begins) else begins[c] for c in cuts]
            sizes = [len(text[: at[0]].encode()), len(text[at[0] : at[1]].encode())]
            assert [units, prefix, middle, prefix_bytes, middle_bytes] == [len(begins), cuts[0], cuts[1] - cuts[0], *sizes]


def test_shared_passages_are_counted_once():
    draw = random.Random(6)
    passage = "".join(draw.choice("abcdefgh") for _ in range(50_000))
    counter = fill_in_middle.UnitCounter(fill_in_middle.character_begins)
    draws = [np.zeros(1, np.int64)] * 2
    counter.cut(pa.array([passage]), draws)
    held = counter.held
    counter.cut(pa.array(["some words before it " + passage]), draws)
    assert counter.held - held < 10_000


def test_middles_restore_the_text(spark, odd_rows):
    made = fill_in_middle.fill_in_middle(odd_rows, plain_percent=0)
    assert len(set(made.columns)) == len(made.columns)
    rows = made.withColumn("restored", fill_in_middle.restore(F.col("formatted"), F.col("form"))).collect()
    assert Counter(r["restored"] for r in rows) == Counter(r["text"] or "" for r in odd_rows.collect())
    assert {r["form"] for r in rows if not r["text"] or "<M>" in r["text"]} == {"plain"}
    moved = [r for r in rows if r["form"] != "plain"]
    assert moved and all(r["formatted"].count("<M>") == 1 and r["prefix_units"] + r["middle_units"] <= r["units"] for r in moved)
    assert fill_in_middle.fill_in_middle(odd_rows.limit(0)).count() == 0


def test_forward_and_backward_passes_equal_all_labellings():
    rng = np.random.default_rng(3)
    owner = np.repeat([0, 1, 2, 4], [3, 1, 6, 2])
    scores, ties = rng.normal(size=len(owner)), rng.normal(size=(2, 2))
    chains = line_quality.Chains(owner)
    got = 1 / (1 + np.exp(-(chains.forward(scores, ties) + chains.backward(scores, ties))))
    for text in (0, 1, 2, 4):
        at = np.flatnonzero(owner == text)
        weights, good = [], []
        for labels in np.ndindex(*[2] * len(at)):
            total = sum(scores[i] * y for i, y in zip(at, labels)) + sum(ties[a, b] for a, b in zip(labels, labels[1:]))
            weights.append(np.exp(total))
            good.append(labels)
        assert np.allclose(got[at], np.average(good, axis=0, weights=weights))


def test_quality_of_held_out_texts(spark, odd_rows):
    draw = random.Random(7)

    def text(good):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(60)]
        lines = [" ".join(words[i : i + 10]) + "." if good else " | ".join(words[i : i + 10]).upper() for i in range(0, 60, 10)]
        return "\n".join(lines)

    rows = [(i, text(i % 3 > 0), "en", "a") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, 0), (2, None)], "doc_id long, quality int")
    model = line_quality.fit_from_labels(docs, labels)
    scored = line_quality.score_documents(docs.filter("doc_id >= 300"), model).collect()
    assert all((r["quality_score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored)
    odd = line_quality.score_documents(odd_rows, model)
    assert len(set(odd.columns)) == len(odd.columns)
    assert all(0 <= r["quality_score"] <= 1 for r in odd.collect())
    assert line_quality.score_documents(odd_rows.limit(0), model).count() == 0
    unknown = line_quality.score_documents(odd_rows, line_quality.fit_from_labels(docs, labels.limit(0)))
    assert {r["quality_score"] for r in unknown.collect()} == {0.5}


def test_terms_are_runs_of_letters():
    found, owner = divergence.terms_of(pa.array(["Ab-cD É1x", None, "", "xy", "z\x7fq"]))
    assert [t.decode() for t in found.to_pylist()] == ["ab", "cd", "É", "x", "xy", "z", "q"]
    assert owner.tolist() == [0, 0, 0, 0, 3, 4, 4]


def test_terms_survive_every_prefix(spark):
    draw = random.Random(9)
    words = ["".join(draw.choice("aé") for _ in range(draw.randint(1, 12))) for _ in range(60)]
    texts = [" ".join(draw.choice(words) for _ in range(12)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "ab"[i % 2]) for i, t in enumerate(texts)], DOCS).repartition(5)
    want = {}
    for i, t in enumerate(texts):
        for word in set(t.split()):
            want.setdefault(word, []).append((i, t.split().count(word)))
    got = {r["term"]: r["counts"] for r in divergence.kept_terms(docs, 5).collect()}
    assert set(got) == {w for w, d in want.items() if len(d) >= 5}
    for word, counts in got.items():
        assert counts == dict(Counter({s: sum(n for i, n in want[word] if "ab"[i % 2] == s) for s in "ab"}) + Counter())


def test_divergence_equals_its_sql(spark, odd_rows, odd):
    from compare import assert_same

    assert_same(jobs.source_divergence(spark, odd), odd, jobs.SOURCE_DIVERGENCE_SQL)
    found = divergence.audit_sources(odd_rows, least_documents=2).collect()
    assert {(r["lang"], r["source"], r["item"]) for r in found if r["part"] == "pair"} >= {("en", "", "a"), ("en", "a", "b")}
    assert divergence.audit_sources(odd_rows.limit(0)).count() == 0
