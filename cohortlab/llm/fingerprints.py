"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A paragraph is a line; its digest covers its text. A section is a run of paragraphs that
ends where their content says so (at an empty line, or after a paragraph whose digest is
a multiple of eight), so an edit does not move the sections after it. Section digests
cover paragraph digests, and the root covers the sections. Equal roots mean equal texts.

A fingerprint is written ``root|tree|codes``. The tree has the sections, each as its own short
digest and then those of its paragraphs. Comparing two trees from the top finds the paragraphs that
were added, deleted or moved. The codes are four letters for each piece of about 32 bytes, cut
where the content says so; comparing them says how alike two texts are. A fingerprint's size is
about a quarter of the text's for short documents, and less for long ones.
"""

from __future__ import annotations

from base64 import urlsafe_b64encode
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW = {
    "string": pa.string(),
    "double": pa.float64(),
    "struct": pa.struct([(name, pa.list_(pa.int32())) for name in ("added", "deleted", "moved")]),
}
_LETTERS = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", dtype=np.uint8
)
_SIX_BITS = np.array([0, 6, 12, 18], dtype=np.uint32)
#: Odd multipliers that spread four neighbouring bytes over 32 bits.
_CUT, _MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
#: A piece ends where the top bits of its last bytes' hash are zero: one byte in 32, but
#: one in 8 at the start of a text, so that short texts have pieces to compare too.
_CUT_SHIFT, _START_SHIFT, _START_BYTES = np.uint32(27), np.uint32(29), 512
#: Text that repeats itself may never say where to end; its pieces are cut at this size.
_LONGEST_PIECE = 256


def _codes(text: bytes) -> str:
    """Four letters for each piece of ``text``."""
    padded = np.frombuffer(b"\n\n\n" + text, dtype=np.uint8).astype(np.uint32)
    inside = padded != 10  # a code depends on nothing before its paragraph
    second = inside[2:-1] & inside[1:-2]
    four = padded[3:] | padded[2:-1] * inside[2:-1] << 8 | padded[1:-2] * second << 16
    four |= padded[:-3] * (second & inside[:-3]) << 24
    hashed = four * _CUT
    last = (hashed >> _CUT_SHIFT) == 0
    last[:_START_BYTES] = (hashed[:_START_BYTES] >> _START_SHIFT) == 0
    last |= padded[3:] == 10
    last[-1] = True
    ends = np.flatnonzero(last) + 1
    sizes = np.diff(ends, prepend=0)
    if sizes.max() > _LONGEST_PIECE:
        long = np.flatnonzero(sizes > _LONGEST_PIECE)
        more = [np.arange(e - s + _LONGEST_PIECE, e, _LONGEST_PIECE) for e, s in zip(ends[long], sizes[long])]
        ends = np.sort(np.concatenate([ends, *more]))
    mixed = four * _MIX
    mixed ^= mixed >> np.uint32(15)
    mixed *= _CUT
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.add.reduceat(mixed, starts)
    sums ^= sums >> np.uint32(13)
    return _LETTERS[(sums[:, None] >> _SIX_BITS) & np.uint32(63)].tobytes().decode()


def _short(digest: bytes) -> str:
    return urlsafe_b64encode(digest[:6]).decode()


@lru_cache(maxsize=4)  # neighbouring rows often bring the same text again
def fingerprint(text: str) -> str:
    """The fingerprint of ``text``; the empty text is one section with one empty paragraph."""
    data = text.encode("utf-8", "surrogatepass")
    root, section = blake2b(digest_size=16), blake2b(digest_size=16)
    sections: list[str] = []
    branch: list[str] = []
    lines = data.split(b"\n")
    for place, line in enumerate(lines, start=1):
        digest = blake2b(line, digest_size=16).digest()
        section.update(digest)
        branch.append(_short(digest))
        if place == len(lines) or not line or digest[0] % 8 == 0:
            root.update(section.digest())
            sections.append(_short(section.digest()) + "".join(branch))
            section, branch = blake2b(digest_size=16), []
    return f"{root.hexdigest()}|{','.join(sections)}|{_codes(data) if data else ''}"


def _pieces(mark: str) -> np.ndarray:
    return np.unique(np.frombuffer(mark[mark.rindex("|") + 1 :].encode(), dtype=np.uint32))


def likeness(one: str, other: str) -> float:
    """Share of the pieces of two fingerprints that both have: 1 for equal texts."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = _pieces(one), _pieces(other)
    if not len(a) or not len(b):
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    return 2.0 * int(np.count_nonzero(both[1:] == both[:-1])) / len(both)


@dataclass(frozen=True)
class Edits:
    """Numbers, from 0, of paragraphs: ``added`` and ``moved`` ones in the new text, ``deleted`` ones
    in the old. Without them, both texts have the same paragraphs in the same order."""

    added: list[int]
    deleted: list[int]
    moved: list[int]


def _in_order(places: list[int]) -> set[int]:
    """Indices of a longest rising subsequence of the distinct ``places``."""
    ends: list[int] = []  # the least place with which a run of each length can end
    last: list[int] = []  # and its index
    before: list[int] = []
    for k, place in enumerate(places):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [place], [k]
    kept, k = set(), last[-1] if last else -1
    while k >= 0:
        kept.add(k)
        k = before[k]
    return kept


def edits(old: str, new: str) -> Edits:
    """What was done to the text of fingerprint ``old`` to get that of ``new``.

    Sections with which both trees begin or end are skipped whole. The other paragraphs are
    matched by their digests, repeated ones in turn. A paragraph that was changed is a deleted and an
    added one. As few matched ones as possible count as moved.
    """
    if old[:32] == new[:32]:
        return Edits([], [], [])
    trees = [mark.split("|")[1].split(",") for mark in (old, new)]
    least = min(map(len, trees))
    begin = next((k for k in range(least) if trees[0][k] != trees[1][k]), least)
    end = next((k for k in range(least - begin) if trees[0][-1 - k] != trees[1][-1 - k]), least - begin)
    first = sum(len(section) // 8 - 1 for section in trees[0][:begin])
    was, now = (
        [section[at : at + 8] for section in tree[begin : len(tree) - end] for at in range(8, len(section), 8)]
        for tree in trees
    )
    waiting = defaultdict(list)
    for place in reversed(range(len(was))):
        waiting[was[place]].append(place)
    matched, added = [], []  # (place in the new text, place in the old one)
    for place, paragraph in enumerate(now):
        if waiting[paragraph]:
            matched.append((place, waiting[paragraph].pop()))
        else:
            added.append(first + place)
    kept = _in_order([place for _, place in matched])
    deleted = sorted(first + place for places in waiting.values() for place in places)
    return Edits(added, deleted, [first + place for k, (place, _) in enumerate(matched) if k not in kept])


def fingerprints(
    texts: DataFrame,
    text_col: str = "text",
    others: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    locate: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns, the fingerprint of ``text_col`` and comparisons with ``others``.

    For each column ``x`` of ``others`` there are ``x_fingerprint`` and ``x_likeness``, the
    likeness of the two fingerprints, and if it is in ``locate`` too, ``x_edits``: the ``added``, ``deleted`` and
    ``moved`` paragraphs that lead from ``text_col`` to it. Null texts count as empty; rows are neither merged
    nor dropped; columns not named are ignored. Rows are independent, so nothing is shuffled.
    """
    compared = [("fingerprint", "string")]
    for other in others:
        compared += [(f"{other}_fingerprint", "string"), (f"{other}_likeness", "double")]
        if other in locate:
            compared.append((f"{other}_edits", "struct<added:array<int>,deleted:array<int>,moved:array<int>>"))
    kinds = [_ARROW[kind.partition("<")[0]] for _, kind in compared]

    def described(first: str, rest: list[str]) -> Iterator[object]:
        yield first
        for name, mark in zip(others, rest):
            yield mark
            yield likeness(first, mark)
            if name in locate:
                yield asdict(edits(first, mark))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*batch.columns[len(keep) :]):
                first, *rest = (fingerprint(value.as_py() or "") for value in row)
                rows.append(tuple(described(first, rest)))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=[*keep, *(name for name, _ in compared)],
            )

    kept = [f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in keep]
    schema = ", ".join([*kept, *(f"`{name}` {kind}" for name, kind in compared)])
    return texts.select(*keep, text_col, *others).mapInArrow(mark, schema)
