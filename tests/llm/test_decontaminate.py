import random

import numpy as np
import pyarrow as pa
import pytest

from carefeed.llm import decontaminate


def fewest_edits(text, item):
    """Edits between the whole item and the nearest part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(item, 1):
        above, row = row, [i]
        for j, letter in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != wanted), above[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("letters", ["ab", "a=", "abcdefgh", "=", "=-"])
def test_leaks_equal_an_exhaustive_alignment(letters):
    draw = random.Random(letters)
    for _ in range(25):
        rows = [(i, "".join(draw.choice(letters) for _ in range(draw.randrange(12, 90)))) for i in range(3)]
        rows.append((9, "x=" + "=" * 40 + "end of table"))
        items = decontaminate.Items.of(rows)
        texts = []
        for _ in range(4):
            body = list(draw.choice(rows)[1])
            for _ in range(draw.randrange(6)):
                body[draw.randrange(len(body))] = draw.choice(["", "z", "=", "ab"])
            before = "".join(draw.choice(letters + "é") for _ in range(draw.randrange(60)))
            texts.append(before + "".join(body) + "=" * draw.randrange(50))
        for text, leaks in zip(texts, decontaminate.leaks_in(pa.array(texts), items).to_pylist(), strict=True):
            best = {i: fewest_edits(text.encode(), body.encode()) for i, body in rows}
            expected = {i: best[i] for (i, _), budget in zip(rows, items.budget, strict=True) if best[i] <= budget}
            found = {}
            for leak in leaks:
                found[leak["item_id"]] = min(leak["edits"], found.get(leak["item_id"], leak["edits"]))
            assert found == expected


def test_ruled_lines_are_no_leak_on_their_own():
    item = "What does this table show?\n" + "=" * 80 + "\n" + "It shows the rain that fell in the northern valley in each month. " * 3
    table = ("=" * 80 + "\n| 1 | 2 |\n") * 3000
    items = decontaminate.Items.of([(1, item)])
    line = np.full(80, ord("="), np.uint8)
    assert decontaminate.candidates(line, np.array([0, 80]), items).size == 0
    found = decontaminate.leaks_in(pa.array([table, f"{table}{item}{table}"]), items).to_pylist()
    assert not found[0] and [(x["start"], x["edits"]) for x in found[1]] == [(len(table), 0)]


def test_large_benchmarks_are_searched_in_blocks(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(12))) for i in range(40)]
    texts = [(i, f"before {rows[i][1]} between {rows[-1 - i][1]} after", "own") for i in range(10)]
    texts += [texts[0], (50, None, "own"), (51, "", "own"), (52, "nothing of the kind is said here", "own")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    results = []
    for size in (1 << 20, 1000):
        found = decontaminate.find_leaks(documents, benchmark, block_bytes=size)
        assert found.columns == documents.columns
        results.append(sorted((r["doc_id"], sorted(tuple(x) for x in r["leaks"])) for r in found.collect()))
    assert results[0] == results[1]
    assert [len(leaks) for _, leaks in results[0]] == [2] * 11 + [0] * 3
