"""Encoding columns of text with a byte-level BPE vocabulary, a batch at a time.

Running text repeats its words, so a batch is cut in front of its spaces by Arrow's
own string kernels, each distinct word is encoded once, those that come again are
remembered, and the ids are put together by position. A byte-level BPE pre-tokenizer never joins text across a
space that a non-space follows, so the result equals encoding the whole text. The few
texts for which a cut in front of every space is not safe (runs of white space, special
strings) go to the tokenizer library as they are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text encoded at once, in bytes; bounds the memory of a task whatever the batch holds.
SLICE_BYTES = 3_000_000
#: Texts longer than this many code points are cut at safe boundaries first.
PART_CHARS = 500_000
#: Memory for remembered words before a task starts afresh, and what each takes on top of
#: its characters and ids.
REMEMBERED_BYTES = 24_000_000
WORD_OVERHEAD = 160

#: The library's own split pattern of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CUT = "\x1f"
_WHITE = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
_SAFE_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` code points that encode independently.

    A cut lies in front of a single space between two word characters. Where there is
    none, the part runs on to the next one or to the end.
    """
    start = 0
    while len(text) - start > size:
        found = _SAFE_BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    symbols = {chr(b): b for b in printable}
    others = [b for b in range(256) if b not in printable]
    return symbols | {chr(256 + k): b for k, b in enumerate(others)}


class TokenEncoder:
    """Token ids of whole texts under the ``tokenizers`` file at ``path``.

    No begin, end or other special tokens are added, nothing is cut or padded, and
    special strings inside a text get the library's default treatment. Null texts count
    as empty ones.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        of_symbol = _byte_of_symbol()
        self.words = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                bytes(of_symbol[c] for c in token): rank
                for token, rank in spec["model"]["vocab"].items()
                if token not in special
            },
            special_tokens={},
        )
        strings = "".join("|" + re.escape(token) for token in sorted(special))
        self.unsafe = f"{_WHITE} {_WHITE}|{_CUT}{strings}"
        self.known: dict[str, bytes] = {}
        self.held = 0  # bytes that the known words take

    def _encode_word(self, word: str, times: int) -> bytes:
        ids = array("I", self.words.encode_ordinary(word)).tobytes()
        size = WORD_OVERHEAD + 4 * len(word) + len(ids)
        if times > 1 and size <= REMEMBERED_BYTES:
            if self.held + size > REMEMBERED_BYTES:
                self.known.clear()
                self.held = 0
            self.known[word] = ids
            self.held += size
        return ids

    def _encode_unsafe(self, text: str) -> np.ndarray:
        parts = list(safe_parts(text))
        found = self.library.encode_batch_fast(parts, add_special_tokens=False)
        return np.concatenate([np.array(part.ids, dtype="<u4") for part in found])

    def _slice(self, texts: pa.Array, want_ids: bool) -> list[np.ndarray] | np.ndarray:
        unsafe = pc.match_substring_regex(texts, self.unsafe)
        by_hand = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))
        if len(by_hand):
            originals = texts.take(pa.array(by_hand)).to_pylist()
            texts = pc.if_else(unsafe, "", texts)
        cut = pc.split_pattern(pc.replace_substring(texts, " ", _CUT + " "), _CUT)
        offsets = cut.offsets.to_numpy()
        words = cut.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        codes = words.indices.to_numpy()
        known = self.known
        ids = [
            found if (found := known.get(word)) is not None else self._encode_word(word, times)
            for word, times in zip(words.dictionary.to_pylist(), np.bincount(codes).tolist())
        ]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        per_word = sizes[codes]
        counts = np.add.reduceat(per_word, offsets[:-1] - offsets[0])
        if not want_ids:
            for row, text in zip(by_hand, originals if len(by_hand) else ()):
                counts[row] = len(self._encode_unsafe(text))
            return counts
        ends = np.cumsum(per_word)
        place = np.repeat(starts[codes] - (ends - per_word), per_word)
        place += np.arange(len(place))
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)[place].astype("<u4", copy=False)
        out = np.split(flat, np.cumsum(counts)[:-1])
        for row, text in zip(by_hand, originals if len(by_hand) else ()):
            out[row] = self._encode_unsafe(text)
        return out

    def _run(self, texts: pa.Array, want_ids: bool) -> Iterator:
        """Results of ``texts`` in order, a slice of bounded size at a time."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return
        sizes = pc.binary_length(texts).to_numpy()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            alone = size > 4 * PART_CHARS
            if row > start and (alone or held + size > SLICE_BYTES):
                yield from self._slice(texts.slice(start, row - start), want_ids)
                start, held = row, 0
            if alone:  # in parts
                parts = pa.array(list(safe_parts(texts[row].as_py())), pa.large_string())
                found = list(self._run_parts(parts, want_ids))
                yield np.concatenate(found) if want_ids else sum(found)
                start, held = row + 1, 0
            else:
                held += size
        if start < len(texts):
            yield from self._slice(texts.slice(start), want_ids)

    def _run_parts(self, parts: pa.Array, want_ids: bool) -> Iterator:
        for k in range(len(parts)):
            yield from self._slice(parts.slice(k, 1), want_ids)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        return np.fromiter(self._run(texts, want_ids=False), dtype=np.int64, count=len(texts))

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, as little-endian unsigned 32-bit numbers."""
        return self._run(texts, want_ids=True)
