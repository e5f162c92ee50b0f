"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its letter n-grams, hashed into a fixed number of
buckets; a linear softmax over that mean gives the language. Embeddings and weights are
trained together by stochastic gradient descent in numpy, on a bounded sample of labelled
texts. A part of the sample that training does not see sets the temperature of the softmax
and the score below which a text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

#: What a text without letters is said to be.
UNDETERMINED = "und"
BUCKET_BITS = 15
GRAM_SIZES = (2, 3, 4)
#: Bytes looked at together; bounds memory for long texts.
BLOCK_BYTES = 1 << 19

_LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters and all bytes of other letters stay; everything else ends a word.
_WORDS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of ``text``, in blocks; words are bounded by one blank."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_WORDS_ONLY).split()) + b" "
    longest = max(GRAM_SIZES)
    for start in range(0, len(data), BLOCK_BYTES):
        block = np.frombuffer(data[start : start + BLOCK_BYTES + longest - 1], dtype=np.uint8)
        code = block.astype(np.uint32)
        rolled = code
        for size in range(2, longest + 1):
            if len(code) < size:
                break
            rolled = (rolled[:-1] << np.uint32(8)) | code[size - 1 :]
            if size in GRAM_SIZES:
                mixed = (rolled + np.uint32(size)) * np.uint32(0x9E3779B1)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """``table``: each bucket's share in each language's logit; ``least``: lowest score kept."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    least: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for block in grams(text):
            total += self.table.take(block, axis=0).sum(axis=0, dtype=np.float64)
            count += len(block)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its calibrated probability; ``und`` and 0 without letters."""
        if not text or not _LETTER.search(text) or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(
    texts: Sequence[str],
    labels: Sequence[str],
    width: int = 16,
    epochs: int = 8,
    rate: float = 0.5,
    lost: float = 0.001,
    seed: int = 5,
) -> LanguageModel:
    """Train on labelled texts; every fifth one only calibrates.

    ``lost`` is the share of calibration texts that the rejection threshold may cost.
    Without any text the model has no language and calls everything undetermined.
    """
    languages = tuple(sorted(set(labels)))
    buckets = 1 << BUCKET_BITS
    if not languages:
        return LanguageModel((), np.zeros((buckets, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (buckets, width))
    weights, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(texts))
    known, unseen = order[np.arange(len(order)) % 5 != 0], order[::5]
    if not len(known):
        known = order
    truth = [languages.index(label) for label in labels]
    bags = {}
    for k in known:
        blocks = list(grams(texts[k]))
        found, counts = np.unique(np.concatenate(blocks), return_counts=True) if blocks else ([], [])
        bags[k] = found, (counts / np.sum(counts))[:, None] if len(found) else counts
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(known):
            found, shares = bags[k]
            if not len(found):
                continue
            mean = (embeddings[found] * shares).sum(axis=0)
            error = _softmax(mean @ weights + bias)
            error[truth[k]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            # Shares are small, so the step for a text's embeddings is scaled to its n-grams.
            embeddings[found] -= step * len(found) * shares * back / np.sqrt(len(found))
    model = LanguageModel(languages, embeddings @ weights, bias)
    logits = np.array([model.logits(texts[k]) for k in unseen])
    own = np.array([truth[k] for k in unseen])
    rows = np.arange(len(own))
    heats = np.geomspace(0.25, 16, 25)
    loss = [-np.log(_softmax(logits / heat)[rows, own] + 1e-12).mean() for heat in heats]
    heat = heats[int(np.argmin(loss))]
    scores = _softmax(logits / heat).max(axis=1)
    least = min(float(np.quantile(scores, lost)), 0.4)
    return LanguageModel(languages, (model.table / heat).astype(np.float32), bias / heat, least)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 600,
) -> LanguageModel:
    """Fit on about ``per_language`` rows of each label, drawn at random from all of them.

    Rows with a null label or text are left out.
    """
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(label_col).count().collect()}
    shares = {label: min(1.0, per_language / n) for label, n in counts.items()}
    if not shares:
        return fit([], [])
    rows = known.sampleBy(label_col, shares, seed=3).select(text_col, label_col).collect()
    rows.sort(key=lambda row: (row[1], row[0]))
    return fit([row[0] for row in rows], [row[1] for row in rows])


def identify(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The ``keep`` columns, ``lang_pred``, ``score`` and ``rejected`` for each row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0 and is rejected, as is one
    that scores below the model's threshold. Whole texts are read, in blocks. Columns not
    named are ignored; nothing is shuffled.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(keep)],
                    pa.array([name for name, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                    pa.array([n == UNDETERMINED or s < model.least for n, s in found], pa.bool_()),
                ],
                names=[*keep, "lang_pred", "score", "rejected"],
            )

    found = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(
        predict, StructType([*(docs.schema[name] for name in keep), *found])
    )
