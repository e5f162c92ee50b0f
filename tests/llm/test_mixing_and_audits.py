"""Clustering, source mixing and the filter audit against brute force on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import pytest
from cohortlab.llm import clustering, filter_audit, mixing


def brute_clusters(rows, clusters, rounds, size):
    kept = [
        (name, tuple(math.floor(1024 * x) for x in vector))
        for name, vector in rows
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) and abs(x) < 65536 for x in vector)
    ]
    kept.sort(key=lambda row: (sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in kept[:clusters]]

    def assigned():
        for name, vector in kept:
            found = [sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids]
            yield name, vector, found.index(min(found)), min(found)

    for _ in range(rounds):
        members = defaultdict(list)
        for _, vector, cluster, _ in assigned():
            members[cluster].append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = tuple(sum(column) // len(vectors) for column in zip(*vectors))
    last = list(assigned())
    inertia = Counter()
    for _, _, cluster, distance in last:
        inertia[cluster] += distance
    return Counter(
        (name, cluster, distance, inertia[cluster], sum(inertia.values()), sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for name, _, cluster, distance in last
    )


@pytest.mark.parametrize("block", [8192, 7])
def test_clusters_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", block)
    picks = random.Random(3)
    rows = [(k, [picks.gauss(k % 4, 0.3) for _ in range(5)]) for k in range(120)]
    rows += [(200 + k, [0.5] * 5) for k in range(30)] + [(7, rows[7][1])] * 2  # copies and repeated rows
    rows += [(None, [-0.0, 1.0, 2.0, -3.5, 1e4]), (300, None), (301, []), (302, [1.0] * 4), (303, [1.0] * 6)]
    rows += [(304 + k, [odd, 1.0, 1.0, 1.0, 1.0]) for k, odd in enumerate([None, math.nan, math.inf, -math.inf, 1e30])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id long, embedding array<double>, id string, cluster int")
    for clusters, rounds in [(6, 4), (400, 2)]:  # the second has more clusters than vectors
        got = clustering.cluster_vectors(table.repartition(4), clusters, rounds, size=5).collect()
        assert Counter(map(tuple, got)) == brute_clusters(rows, clusters, rounds, 5)


def test_no_vectors_make_no_clusters(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(table).count() == 0
    assert clustering.cluster_vectors(table.limit(0)).count() == 0


def brute_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, open_names, targets = float(sum(sizes.values())), list(names), {}
    while True:
        share = {name: left * weight[name] / sum(weight[n] for n in open_names) for name in open_names}
        over = [name for name in open_names if share[name] > most * sizes[name]]
        if not over:
            return targets | share
        for name in over:
            targets[name] = float(most * sizes[name])
            left -= targets[name]
            open_names.remove(name)


@pytest.fixture(scope="module")
def mixed_rows():
    """Sources of very different sizes, one of them with most rows, one without a word."""
    picks = random.Random(8)
    sources = ["b"] * 300 + ["a"] * 9 + ["Z", "é", None, None, "", "c", "c", "d"] * 3
    rows = [(k, "w " * picks.randrange(1, 60), source) for k, source in enumerate(sources)]
    rows += [(900, None, "none"), (901, "\t\n ", "none"), (902, "one word\x0bmore", "a"), (None, "x y", "b")]
    return rows + [(5, rows[5][1], "b")] * 3


def test_sources_are_mixed_to_their_targets(spark, mixed_rows):
    table = spark.createDataFrame([(*row, 0, 0) for row in mixed_rows], "doc_id long, text string, source string, size int, key int")
    quality = spark.createDataFrame([(k, 2.0) for k in range(0, 300, 2)] + [(4, 0.1), (None, 9.0)], "doc_id long, weight double")
    got = mixing.mix_sources(table.repartition(5), quality).collect()
    again = mixing.mix_sources(table.repartition(2), quality).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again)) and len(got) == len(mixed_rows)
    words = [(name, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source) for name, text, source in mixed_rows]
    sizes = Counter()
    for _, size, source in words:
        sizes[source] += size
    targets = brute_targets(sizes, (5, 2, 1), 3)
    source_of = dict((name, source) for name, _, source in words)
    assert Counter((row.doc_id, row["size"]) for row in got) == Counter((name, size) for name, size, _ in words)
    taken = Counter()
    for row in got:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        epochs = int(row.target / row.source_size) if row.source_size else 0
        assert epochs * row["size"] <= row.taken <= min(3, epochs + 1) * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[source] - targets[source]) <= 0.5001 for source in sizes)


def test_good_documents_are_drawn_first(spark):
    """Of equally long documents, those of four times the weight are taken far more often."""
    rows = [(k, f"w{k}", "big" if k < 4000 else "small") for k in range(4100)]
    quality = spark.createDataFrame([(k, 4.0) for k in range(2000)], "doc_id long, weight double")
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), quality, weights=(1, 3)).collect()
    assert {row.taken for row in got if row.doc_id >= 4000} == {3}  # the cap
    plain = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), quality, weights=(1, 1), most=30)
    drawn = Counter(row.doc_id < 2000 for row in plain.where("doc_id < 4000 AND taken > 0").collect())
    # Half of all words: 2,000 * (1 - x**4) heavy documents and 2,000 * (1 - x) others, x = 0.71.
    assert sum(drawn.values()) == 2050 and drawn[True] == pytest.approx(1480, abs=80)


def test_empty_tables_mix_to_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(none).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, None)], none.schema)).first().taken == 0


def fails(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copied,
    }


def test_filter_audit_equals_running_the_filters(spark):
    picks = random.Random(6)
    texts = [None, "", "A", "#", "word " * 120, " ".join(f"w{k}" for k in range(130)), "É" * 20 + " a | b"]
    texts += [" ".join(picks.choice(["a", "B&", "word", "C"]) + str(picks.randrange(90 + k)) for _ in range(90 + k)) for k in range(25)]
    rows = [(k, picks.choice(texts), picks.choice(["en", "de", "", None])) for k in range(160)]
    rows += [(None, "A", "en"), (None, "A", "en"), (3, rows[3][1], rows[3][2]), (1000, "w" * 50_000, "fr")]
    labels = [(k, k % 2, k % 3 == 0) for k in range(0, 160, 2)] + [(4, 1, 0), (None, 1, 1), (5000, 1, 1), (6, None, None)]
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, lang string, n int, mask string")
    marked = spark.createDataFrame([(k, q, None if t is None else int(t)) for k, q, t in labels], "doc_id long, quality int, toxic int")
    got = Counter(map(tuple, filter_audit.audit_filters(docs.repartition(4), marked).collect()))

    least = {}
    for name, text, _ in rows:
        if name is not None:
            least[text or ""] = min(name, least.get(text or "", name))
    good = {k for k, q, _ in labels if q == 1 and k is not None}
    toxic = {k for k, _, t in labels if t == 1 and k is not None}
    parts = defaultdict(list)
    for name, text, part in rows:
        parts[part or ""].append((name, fails(text or "", name is not None and least[text or ""] < name)))
    want = []
    for part, held in parts.items():
        totals = Counter()
        for order in permutations("ABCDE"):
            left = held
            for step, own in enumerate(order, start=1):
                gone = [row for row in left if row[1][own]]
                left = [row for row in left if not row[1][own]]
                totals[own] += len(gone)
                failing = [row for row in held if row[1][own]]
                only = sum(sum(row[1].values()) == 1 for row in failing)
                lost = [sum(name in marks for name, _ in gone) for marks in (good, toxic)]
                want.append([part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), only, *lost, own])
        for row in want:
            if row[0] == part:
                row[-1] = totals[row[-1]]
    assert got == Counter(map(tuple, want))
    assert filter_audit.audit_filters(docs.limit(0), marked).count() == 0
