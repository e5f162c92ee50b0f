"""Texts whose sets of word n-grams are alike, by a MinHash join with Bayesian pruning.

1. Each text gets the MinHash values of its n-gram set, cut into bands. Texts with equal sets are
   one class and go on as one.
2. Classes that share a band are candidates. Their values are compared a few at a time, and a pair
   is dropped as soon as its posterior probability of reaching the threshold is below
   ``TOLERANCE``. What is left joins classes into small sets of likely near duplicates; texts that
   merely share some boilerplate stay apart.
3. Within each set, the exact similarity is computed from the n-grams, again behind the pruning.
4. Pairs never become rows. Both comparisons return, for each class, the group that it is joined
   to, and the exact one its number of links.

Large groups of candidates and large sets are cut into blocks, and each pair of blocks is a task
of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.decontamination import text_key
from cohortlab.plans.storage import materialize

HASHES = 80
#: Chance that a pair exactly at the threshold shares no band, at most.
MISSED = 1e-4
#: MinHash values compared before the next look at the posterior.
STEP = 16
TOLERANCE = 1e-6
#: N-grams, and classes, per block of a set; classes per block of a band.
BLOCK_GRAMS = 300_000
BLOCK_CLASSES = 4_000

_WORD = re.compile(r"\w+")
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _SPREAD
    return values ^ (values >> np.uint64(29))


def word_grams(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-case words.

    A text of fewer words is one run; a text without words has none.
    """
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    # Eight bytes of digest for each distinct word, looked up for the others.
    codes = {word: blake2b(word.encode("utf-8", "replace"), digest_size=8).digest() for word in set(words)}
    hashes = np.frombuffer(b"".join(map(codes.__getitem__, words)), dtype=np.uint64)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = _mixed(runs + hashes[k : len(runs) + k])
    return np.unique(runs)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The least value of ``grams`` under each of ``HASHES`` hash functions."""
    least = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(grams), 4096):
        mixed = grams[start : start + 4096, None] * _FACTORS
        mixed ^= mixed >> np.uint64(32)
        np.minimum(least, (mixed * _SPREAD).min(axis=0), out=least)
    return least


def band_size(threshold: float) -> int:
    """Values per band: as many as leave pairs at ``threshold`` a common band almost surely."""
    sizes = [k for k in range(1, 11) if (1 - threshold**k) ** (HASHES // k) <= MISSED]
    return max(sizes, default=1)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """How many of the first ``n`` values must agree for a pair to stay, for each look.

    With a uniform prior, the similarity after ``m`` of ``n`` matches has the distribution
    Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """

    def posterior(m: int, n: int) -> float:
        return sum(
            comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1)
        )

    looks = range(STEP, HASHES + 1, STEP)
    return {n: next(m for m in range(n + 1) if posterior(m, n) >= tolerance) for n in looks}


class _Cell:
    """Classes to be compared: all with each other, or one block with another."""

    def __init__(self, threshold: float, size: int):
        self.threshold, self.size, self.needed = threshold, size, least_matches(threshold)

    def links(
        self, texts: list[str | None], sides: np.ndarray, crossing: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each text, the later ones that reach the threshold; ``crossing``: of the other side."""
        found = [word_grams(text, self.size) for text in texts]
        counts = np.array([len(grams) for grams in found])
        values = np.array([min_hashes(grams) for grams in found])
        distinct, codes = np.unique(np.concatenate(found), return_inverse=True)
        codes = np.split(codes, np.cumsum(counts)[:-1])
        marked = np.zeros(len(distinct), dtype=np.int32)
        for one in range(len(texts) - 1):
            rest = np.arange(one + 1, len(texts))
            if crossing:
                rest = rest[sides[rest] != sides[one]]
            matches = np.zeros(len(rest), dtype=np.int64)
            for look, least in self.needed.items():
                part = slice(look - STEP, look)
                matches += (values[rest, part] == values[one, part]).sum(axis=1)
                rest, matches = rest[matches >= least], matches[matches >= least]
                if not len(rest):
                    break
            if not len(rest):
                continue
            marked[codes[one]] = 1
            starts = np.cumsum(counts[rest]) - counts[rest]
            shared = np.add.reduceat(marked[np.concatenate([codes[k] for k in rest])], starts)
            marked[codes[one]] = 0
            union = counts[one] + counts[rest] - shared
            yield one, rest[shared >= self.threshold * union - 1e-9]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compare(threshold: float, size: int):
    """Number of links and smallest linked node of each class, for rows sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = _Cell(threshold, size)
        for (_, first, second), members in groupby(_rows(batches), key=lambda row: row[:3]):
            # Repeated rows of a document come one after the other.
            texts = {node: (side, text) for _, _, _, node, side, text in members}
            nodes = list(texts)
            parent, links = list(range(len(nodes))), np.zeros(len(nodes), dtype=np.int64)

            def root(k: int) -> int:
                while parent[k] != k:
                    parent[k] = k = parent[parent[k]]
                return k

            sides = np.array([side for side, _ in texts.values()])
            found = cell.links([text for _, text in texts.values()], sides, first != second)
            for one, others in found:
                links[one] += len(others)
                links[others] += 1
                for other in others.tolist():
                    a, b = root(one), root(other)
                    parent[max(a, b)] = min(a, b)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([nodes[k] for k in linked], pa.int64()),
                    pa.array([nodes[root(k)] for k in linked.tolist()], pa.int64()),
                    pa.array(links[linked]),
                ],
                names=["node", "root", "links"],
            )

    return run


def _sketch(size: int, threshold: float):
    each = band_size(threshold)
    bands = HASHES // each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, found, short = [], [], [], []
            for text, own in zip(batch.column(1), batch.column(2)):
                grams = word_grams(text.as_py(), size)
                sizes.append(len(grams))
                if len(grams):
                    keys.append(blake2b(grams.tobytes(), digest_size=16).digest())
                    values = min_hashes(grams)
                    band = np.arange(bands, dtype=np.uint64)
                    for k in range(each):
                        band = _mixed(band + values[k : bands * each : each])
                    found.append(band.view(np.int64))
                    short.append((values >> np.uint64(48)).astype(np.uint16).tobytes())
                else:  # without words, only equal texts are alike
                    keys.append(own.as_py())
                    found.append(np.zeros(0, dtype=np.int64))
                    short.append(b"")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                    pa.array(found, pa.list_(pa.int64())), pa.array(short, pa.binary()),
                ],
                names=["id", "text_key", "grams_key", "n_grams", "bands", "values"],
            )

    return run


def _likely(threshold: float):
    """(node, root) of classes joined by pairs that may reach the threshold, for rows sorted by cell.

    Only the joined sets are wanted, so classes that are joined already are not compared.
    """
    needed = least_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first, second), members in groupby(_rows(batches), key=lambda row: row[:3]):
            nodes, sides, values = zip(*(row[3:] for row in members))
            nodes, sides = np.array(nodes), np.array(sides)
            values = np.frombuffer(b"".join(values), dtype=np.uint16).reshape(len(nodes), HASHES)
            root = np.arange(len(nodes))
            for one in range(len(nodes) - 1):
                rest = np.flatnonzero(root[one + 1 :] != root[one]) + one + 1
                if first != second:
                    rest = rest[sides[rest] != sides[one]]
                matches = np.zeros(len(rest), dtype=np.int64)
                for look, least in needed.items():
                    part = slice(look - STEP, look)
                    matches += (values[rest, part] == values[one, part]).sum(axis=1)
                    rest, matches = rest[matches >= least], matches[matches >= least]
                if len(rest):
                    root[np.isin(root, root[rest])] = root[one]
            joined = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]])], names=["node", "root"])

    return run


def _in_blocks(rows: DataFrame, group: str, blocks: DataFrame) -> DataFrame:
    """``rows`` once for each pair of blocks that their own one belongs to, sorted by cell.

    ``blocks`` has the number of blocks of each group. Each pair of rows of a group meets in one cell.
    """
    side = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        rows.join(blocks, group).withColumn("side", side).select("*", every)
        .withColumns({"one": F.least("side", "other"), "two": F.greatest("side", "other")})
        .repartition(group, "one", "two")
        .sortWithinPartitions(group, "one", "two", "node")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    size: int = 5,
) -> DataFrame:
    """One row per row of ``docs`` with the group of near duplicates it belongs to.

    Columns: the id, ``text_key`` (a digest of the text), ``group`` (a number that only this
    result knows), ``class_id``, the smallest id of the group, and ``n_links``, how many other n-gram sets reach ``threshold`` (Jaccard similarity)
    with the row's own. Groups are joined by links and by equal sets; a row without either is
    a group of its own. Texts without words are alike only if equal; null counts as empty.
    Repeated ids and rows are kept. If all ids of a group are null, so is its ``class_id``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_col, text_key(F.col(text_col)).alias("text_key"))
    sketches = materialize(
        texts.mapInArrow(
            _sketch(size, threshold),
            f"id {kind}, text_key binary, grams_key binary, n_grams long, bands array<long>, values binary",
        )
    )
    classes = materialize(
        sketches.groupBy("grams_key")
        .agg(F.min(F.struct("id", "text_key", "n_grams", "bands", "values")).alias("own"))
        .select("grams_key", "own.*", F.monotonically_increasing_id().alias("node"))
    )
    banded = classes.select("node", "values", F.explode("bands").alias("band"))
    common = (
        banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("band", F.ceil(F.col("n") / BLOCK_CLASSES).cast("int").alias("blocks"))
    )
    likely = _in_blocks(banded, "band", common).select("band", "one", "two", "node", "side", "values")
    connected = materialize(
        connected_components(likely.mapInArrow(_likely(threshold), "node long, root long"))
    )
    members = classes.join(connected, "node").select("component", "node", "id", "text_key", "n_grams")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_grams") / BLOCK_GRAMS, F.count(F.lit(1)) / BLOCK_CLASSES)).cast("int").alias("blocks")
    )
    # These rows grow with the corpus, so they are merged with the texts at every size.
    wanted = materialize(members).withColumnsRenamed({"id": "_id", "text_key": "_key"}).hint("merge")
    found = texts.join(
        wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    ).select("component", "node", F.col(text_col).alias("text"))
    cells = _in_blocks(found, "component", blocks).select("component", "one", "two", "node", "side", "text")
    compared = materialize(
        cells.mapInArrow(_compare(threshold, size), "node long, root long, links long")
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = connected_components(compared.select("node", "root"))
    named = (
        classes.select("grams_key", "id", "node")
        .join(groups, "node", "left")
        .join(links, "node", "left")
        .select(
            "grams_key", "id", F.coalesce("component", "node").alias("component"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    named = materialize(named)
    smallest = named.groupBy("component").agg(F.min("id").alias("class_id"))
    return (
        sketches.select("id", "text_key", "grams_key")
        .join(named.join(smallest, "component").drop("id"), "grams_key")
        .select(
            F.col("id").alias(id_col), "text_key", F.col("component").alias("group"),
            "class_id", "n_links",
        )
    )
