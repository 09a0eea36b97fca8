"""Identity clusters against a union-find over the same links."""

import datetime as dt

from carefeed.operators import identity
from carefeed.schema import PLACEHOLDER_ID, STAGING_SCHEMA
from carefeed.sources.tables import TableSet


def union_find(rows):
    nodes = {r[1] for r in rows if r[1] not in (None, "", PLACEHOLDER_ID)}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for name, cid, dob in rows:
        if cid in nodes and name and dob is not None:
            by_key.setdefault((name.lower(), dob), []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ids), len(ids)) for ids in members.values() for n in ids}


def _staging(spark, rows):
    full = [(name, cid, dt.date(2020, 1, 1), None, "FLU", "Kim", "KA", "IND", dob, True) for name, cid, dob in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_chains_and_odd_rows(spark):
    d1, d2, d3 = dt.date(1990, 1, 1), dt.date(1980, 5, 5), dt.date(1970, 7, 7)
    # Made-up people: a chain z9 - a1 - m5 - b2 through two keys, a case
    # difference, NULL and empty names, the placeholder and an empty id.
    rows = [
        ("Ana", "z9", d1), ("ANA", "a1", d1), ("ana", "a1", d2), ("Ana", "m5", d2), ("Bo", "m5", d3),
        ("bo", "b2", d3), ("Cy", "c3", d1), (None, "c4", d1), ("", "c5", d1), ("Ana", PLACEHOLDER_ID, d1),
        ("Ana", "", d1), ("Di", "d6", None), ("Di", "d7", None), ("Cy", "c3", d1),
    ]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.connected_ids(_staging(spark, rows)).collect()}
    assert got == union_find(rows)
    assert got["b2"] == ("a1", 4) and got["c4"] == ("c4", 1) and PLACEHOLDER_ID not in got and "" not in got


def test_long_chain_settles(spark):
    dob = dt.date(2000, 1, 1)
    rows = []
    for i in range(40):
        rows.append((f"p{i}", f"id{i:03d}", dob))
        rows.append((f"p{i}", f"id{i + 1:03d}", dob))
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.connected_ids(_staging(spark, rows)).collect()}
    assert got == union_find(rows)
    assert set(got.values()) == {("id000", 41)}


def test_shared_tables(spark, small):
    staging = TableSet(spark, small).staging_records
    rows = [(r["customer_name"], r["customer_id"], r["dob"]) for r in staging.select("customer_name", "customer_id", "dob").collect()]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.connected_ids(staging).collect()}
    assert got == union_find(rows)


def test_long_chain_with_its_smallest_id_at_the_far_end(spark):
    # Neighbouring ids share a name, so 500 ids form one chain; the order of ids along it is scrambled.
    ids = [f"{(i * 7919) % 500 + 2:09d}" for i in range(499)] + [f"{1:09d}"]
    day = dt.date(1990, 1, 1)
    rows = [(f"link{i}", cid, day) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) for cid in pair]
    got = identity.connected_ids(_staging(spark, rows)).collect()
    assert {(r["cluster_id"], r["cluster_size"]) for r in got} == {(ids[-1], 500)}
