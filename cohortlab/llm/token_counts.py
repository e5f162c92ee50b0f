"""Token counts of whole texts, for budgets and length filters.

Arrow batches go to the encoder and only lengths come back; no token id leaves the
task. Batches are cut by bytes, not rows, and very long texts in parts at boundaries
that no token crosses, so memory is bounded for any mix of lengths. No shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlab.llm.tokens import TokenEncoder


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file that every executor can
    read. Null texts count as empty (0 tokens), repeated rows are kept, ids may be null,
    and other columns of ``docs`` are ignored, whatever their names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            n_tokens = pa.array(encoder.counts(texts))
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(count, schema)
