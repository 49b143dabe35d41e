"""Connected components against union-find; newest-wins merges against a
single curation of all versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelens.operators.components import bipartite_components
from carelens.plans import curation, versions
from carelens.session import work_path
from tests.feeds import event, write_feeds


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(0, 60), "r", rng.randrange(0, 50)) for _ in range(70)]
    df = spark.createDataFrame(edges, "event_id long, source string, record_id long")
    left, _right = bipartite_components(df, "event_id", ["source", "record_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for e, _, r in edges:
        a, b = find(("e", e)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for e, _, _ in edges:
        groups.setdefault(find(("e", e)), set()).add(e)
    expected = {e: min(g) for g in groups.values() for e in g}
    got = {r["event_id"]: r["component_id"] for r in left.collect()}
    assert got == expected


def _versions(seed=1):
    rng = random.Random(seed)
    rows, seen = [], set()
    for i in range(200):
        eid = rng.randrange(0, 60)
        discharge = rng.choice(["2024-01-20", "2024-01-05", None])
        etype = rng.choice(["ADMISSION", "ed visit", "bogus"])
        created = f"2024-0{rng.randrange(1, 10)}-1{rng.randrange(0, 9)} 00:00:00"
        if (eid, created) in seen:
            continue
        seen.add((eid, created))
        rows.append(event(eid, 7, "2024-01-10", discharge, event_type=etype, created=created))
    return rows


def test_merge_in_any_batches_equals_one_curation(spark):
    rows = _versions()
    base = write_feeds(spark, {"clinical_events": rows + rows[:20]})
    raw = curation.Feeds(spark, base).clinical_events
    expected = sorted(map(tuple, curation.split_events(raw)[0].collect()))
    for cutoff in ["2024-01-01 00:00:00", "2024-05-01 00:00:00", "2025-01-01 00:00:00"]:
        got = versions.event_version_upsert(spark, base, cutoff)
        assert sorted(map(tuple, got.collect())) == expected
    table = work_path(spark, "tables", "test-store", unique=True)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    for n, part in enumerate(reversed(parts)):
        versions.merge_event_versions(table, part, f"part-{n}")
    versions.merge_event_versions(table, parts[0], "again")
    assert sorted(map(tuple, versions.curated_store(spark, table).collect())) == expected


def test_a_batch_is_appended_once_and_runs_are_merged(spark):
    """A small batch adds one run and leaves the others; the same batch again
    adds nothing; after eight batches one run holds them all."""
    rows = _versions(2)
    base = write_feeds(spark, {"clinical_events": rows})
    raw = curation.Feeds(spark, base).clinical_events
    path = work_path(spark, "tables", "test-store", unique=True)
    store = versions.event_store(path)
    for n in range(9):
        part = raw.where(F.pmod(F.xxhash64("event_id", "created_timestamp"), F.lit(9)) == n)
        for _ in range(2):
            versions.merge_event_versions(path, part, f"b{n}")
            assert len(store._runs(spark)) == n + 1 + (n >= 7)
    assert len(store.replaced_runs(spark)) == 8
    assert len({f.split("/")[-2] for f in store.current(spark).inputFiles()}) == 2
    expected = sorted(map(tuple, curation.split_events(raw)[0].collect()))
    assert sorted(map(tuple, versions.curated_store(spark, path).collect())) == expected


def test_components_of_a_long_shuffled_chain(spark):
    rng = random.Random(9)
    ids = list(range(200))
    rng.shuffle(ids)
    # A path e0 - r0 - e1 - r1 - ... whose event ids are in random order.
    edges = []
    for i in range(len(ids) - 1):
        edges += [(ids[i], "r", i), (ids[i + 1], "r", i)]
    df = spark.createDataFrame(edges, "event_id long, source string, record_id long")
    left, right = bipartite_components(df, "event_id", ["source", "record_id"])
    assert {r["component_id"] for r in left.collect()} == {0}
    assert {r["component_id"] for r in right.collect()} == {0}
