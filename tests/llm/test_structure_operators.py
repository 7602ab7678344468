"""Repair of conversations, clusters of vectors and license mentions, on small made-up tables."""

import heapq
import itertools
import re

import numpy as np
import pytest

from keyledger.llm.centroids import Zones, cluster_vectors, hilbert_places
from keyledger.llm.licenses import SIGNALS, rules, scan_licenses
from keyledger.llm.repair import repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Cost and letters of the best repair of (role, text) rows, by trying all edits in order of cost and letters."""
    unfit, unfinished, seen = [], [], set()
    for role, text in rows:
        ends = text.strip(" \t\n\x0b\f\r")[-1:]
        unfit.append(not ends or (role, text) in seen)
        unfinished.append(bool(ends) and ends not in ".!?")
        seen.add((role, text))
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, at = heapq.heappop(heap)
        if i == len(rows) and at in ("", "a"):
            return cost, letters
        if (i, at) in done:
            continue
        done.add((i, at))
        new = "a" if at == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", i, new))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, at))
            role, more = rows[i][0][:1], 5 * unfinished[i]
            if not unfit[i]:
                heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, new))
                if role == new or role == "s" and not at:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, role))


def summaries(spark, rows):
    found = summarize_repairs(repair_conversations(spark.createDataFrame(rows, TURNS)))
    return {r["conv_id"]: r for r in found.collect()}


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_repairs_are_the_least_of_the_cheapest(spark, batch):
    rng = np.random.default_rng(5)
    rows = []
    for conv in range(60):  # made-up turns, many of them out of order, empty, cut off or repeated
        for turn in range(rng.integers(1, 9)):
            rows.append((conv, turn, str(rng.choice(["user", "assistant", "system", "tool"])),
                         str(rng.choice(["a.", "b!", "c?", "cut", " \n", "d.", "e.", "f."]))))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = summaries(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        assert (got[conv]["cost"], got[conv]["audit"]) == plain_repair([r[2:] for r in turns])


def test_repaired_turns_and_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "There?"), (1, 4, "assistant", "Yes."),  # a gap, and two users
            (None, None, None, None), (None, 2, "user", "Alone."), (3, 0, "user", ""),
            *[(4, t, ("user", "assistant")[t % 2], "%d." % t) for t in range(3000)]]
    repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    assert repaired.limit(0).count() == 0
    turns = [(r["edit"], r["role"], r["text"]) for r in repaired.where("conv_id = 1").collect()]
    assert turns == [("D", "user", "Hi."), ("K", "user", "There?"), ("K", "assistant", "Yes.")]
    got = summaries(spark, rows)
    assert (got[1]["gaps"], got[1]["illegal"], got[1]["cost"]) == (2, 1, 2)
    assert (got[None]["blank"], got[None]["gaps"], got[None]["audit"]) == (1, 0, "DD")
    assert (got[3]["audit"], got[3]["blank"]) == ("D", 1)
    assert (got[4]["audit"], got[4]["cost"]) == ("K" * 3000, 0)
    assert summaries(spark, []) == {}


def test_neighbouring_places_are_neighbouring_cells():
    cells = np.array(list(itertools.product(range(4), repeat=3)))
    places = hilbert_places(cells, 2)
    assert sorted(places) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [300, 2 ** 22])
def test_boxes_never_lose_the_nearest_centroid(size):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-size, size, (30, 8))
    vectors = np.concatenate([centroids[rng.integers(0, 30, 700)] + rng.integers(-9, 9, (700, 8)), centroids[:1]])
    order = np.lexsort(vectors.T)
    zones = Zones(np.concatenate([centroids, centroids[:5]]))  # equal centroids: the first one counts
    cluster, distance = zones.nearest(vectors[order])
    far = ((vectors[order][:, None, :] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def plain_clusters(vectors, first, rounds):
    centroids = [list(vectors[i]) for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, group in members.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v)[::-1] + (centroids[nearest(v)[1]],) for i, v in vectors.items()}


def test_clusters_equal_plain_ones(spark):
    from hashlib import sha256
    rng = np.random.default_rng(2)
    values = {i: [float(x) for x in rng.normal(size=4)] for i in range(90)}
    values |= {90 + i: values[3] for i in range(9)}  # copies
    odd = [(200, None), (201, []), (202, [1.0] * 5), (203, [1.0, None, 1.0, 1.0]), (204, [1.0, float("nan"), 1.0, 1.0]),
           (205, [float("inf")] * 4), (206, [1e30] * 4)]
    rows = spark.createDataFrame([*values.items(), *odd], "vec_id long, embedding array<double>")
    scaled = {i: [int(np.floor(256 * x)) for x in v] for i, v in values.items()}
    first = sorted(values, key=lambda i: sha256(b"2:%d" % i).hexdigest())[:7]
    want = plain_clusters(scaled, first, 3)
    got = cluster_vectors(rows.selectExpr("*", "1 as cluster", "2 as place"), clusters=7, rounds=3, length=4).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == want
    assert {r["inertia"] for r in got} == {sum(d for _, d, _ in want.values())}
    few = cluster_vectors(rows.where("vec_id < 3"), clusters=7, rounds=1, length=4)
    assert {r["distance"] for r in few.collect()} == {0}
    assert cluster_vectors(rows.limit(0), length=4).count() == 0


def found_licenses(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as labels")
    return [r.asDict() for r in scan_licenses(rows).orderBy("doc_id").collect()]


def test_license_phrases_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    pieces = ["MIT", "mit", "License", "license,", "Apache", "general", "PUBLIC", "é", "x2", "-", "licenses", "mit_license"]
    texts = [" ".join(rng.choice(pieces, rng.integers(0, 40))) for _ in range(80)] + [None, "", "mit license " * 3000]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for text, got in zip(texts, found_licenses(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        assert (got["n_words"], got["n_base"]) == (len(words), len(places))
        assert got["base_labels"] == sorted({label for _, label in places})
        assert set(got["base_labels"]) <= set(got["labels"])
        assert (got["first_word"], got["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_longer_and_earlier_rules_decide_overlaps(spark):
    cases = {"Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
             "under the GNU Lesser General Public License v2.1 or later": {"gpl", "lgpl-2.1"},
             "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"}, "GPLv3": {"gpl-3.0"}, "a driving licence": set(),
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"}}
    got = found_licenses(spark, cases)
    assert [set(r["labels"]) for r in got] == list(cases.values())
    assert all((r["score"] > 0.5) == bool(r["labels"]) and r["score"] < 1 for r in got)


def test_rules_are_tried_in_every_text_they_can_match(spark):
    cases = {"Apache 2.0": {"apache-2.0"}, "Released under MIT.": {"mit"}, "lgpl2.1, GPL2": {"lgpl-2.1", "gpl-2.0"},
             "FreeBSD license": {"bsd-2-clause"}, "published by Apache2": {"apache-2.0"}, "we submit a permit": set(),
             "Redistribution and use in source and binary forms, with or without modification": {"bsd"},
             "has waived all copyright and related or neighboring rights": {"cc0-1.0"}}
    assert [set(r["labels"]) for r in found_licenses(spark, cases)] == list(cases.values())


def test_rules_are_many_and_distinct():
    every = rules()
    assert len(every) > 300 and SIGNALS
    for rule in every:
        re.compile(rule["pattern"])
        assert rule["keyword"] in rule["pattern"]
