"""The stages from documents to packed sequences, one by one, on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Columns that the operators also make, and one that is no plain name.
CLASHING = "score lang_pred rejected n_words n_hit n_items contaminated row group class_id text_key _id n".split()
SOUNDS = {"aa": "ka lo mi ru ta".split(), "bb": "sch ein ung ver ber".split()}


def said(seed: int, lang: str, n: int = 40) -> str:
    picks = random.Random(seed)
    return " ".join("".join(picks.choices(SOUNDS[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    def build(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
        extra = {name: F.lit("x") for name in CLASHING} | {"two words": F.lit(1)}
        return docs.withColumns(extra).repartition(3)

    return build


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, said(900, "aa", 30)), (2, None), (3, "!")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, docs, folder) -> Counter:
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert out.where("score <> 'x' OR n <> 'x' OR `two words` <> 1").count() == 0
    return Counter((row.doc_id, row.text) for row in out.collect())


def test_unknown_languages_go(spark, table, folder):
    rows = [(k, said(k, lang), lang, 1) for k, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(500, None, "aa", None), (501, "", None, 0), (502, "12 !", None, 4)]
    docs = table([*rows, (None, said(7, "aa"), None, 1), rows[3], *odd])
    want = Counter((row[0], row[1]) for row in [*rows, (None, said(7, "aa")), rows[3]])
    assert kept(corpus_pipeline.keep_known_languages, spark, docs, folder) == want


def test_one_document_of_each_group_stays(spark, table, folder):
    base = said(1, "aa", 300)
    near = base.replace(base.split()[150], "changed", 1)
    rows = [(5, base, "aa", 1), (3, near, "aa", 1), (9, base, "aa", 1), (3, near, "aa", 1), (8, said(2, "bb"), "bb", 1)]
    rows += [(20, None, None, None), (21, "", None, 0), (22, "!", None, 1), (None, said(3, "bb"), None, 1), (30, said(3, "bb"), None, 1)]
    got = kept(corpus_pipeline.keep_one_of_each_group, spark, table(rows), folder)
    assert got == Counter([(3, near), (8, said(2, "bb")), (20, None), (22, "!"), (None, said(3, "bb"))])


def test_contaminated_documents_go(spark, table, folder):
    passage = said(900, "aa", 30)
    rows = [(1, passage, "aa", 1), (2, f"{said(4, 'bb')} {passage}", "aa", 1), (3, passage[:40], "aa", 1)]
    rows += [(4, f"{said(5, 'bb', 571)} {passage}", "bb", 1), (5, f"{said(5, 'bb', 570)} {passage}", "bb", 1)]  # 30 of 601, of 600
    rows += [(6, None, None, None), (7, "", None, 0), (None, said(6, "bb"), None, 1), (3, passage[:40], "aa", 1)]
    got = kept(corpus_pipeline.drop_contaminated, spark, table(rows), folder)
    want = [row for row in rows if row[0] not in (1, 2, 5)]
    assert got == Counter((row[0], row[1]) for row in want)


def test_secrets_are_masked(spark, table, folder):
    secret = "AKIA" + "Q" * 16  # made up
    rows = [(1, f"é {secret} end", "aa", 99), (2, "plain", "aa", 5), (3, None, None, 7), (4, secret, None, None), (4, secret, None, None)]
    docs = table(rows)
    got = kept(corpus_pipeline.hide_secrets, spark, docs, folder)
    assert got == Counter((k, text and re.sub(secret, "[secret]", text)) for k, text, _, _ in rows)
    lengths = {row.doc_id: row.n_chars for row in corpus_pipeline.hide_secrets(spark, docs, folder).collect()}
    assert lengths == {1: len("é [secret] end"), 2: 5, 3: 7, 4: 8}


def test_all_texts_are_packed(spark, table, folder):
    rows = [(k, said(k, "aa", 10 + 90 * k), "aa", 1) for k in range(12)] + [(50, None, None, None), (51, "", None, 0), (None, "a", None, 1)]
    packed = corpus_pipeline.pack(spark, table(rows), folder).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {name: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for name, text, _, _ in rows}
    tokens, filled = Counter(), Counter()
    for row in packed:
        tokens[row.doc_id] += row.length
        filled[row.sequence_id] += row.length
    assert tokens == want and max(filled.values()) <= 1024


def test_stages_take_empty_tables(spark, table, folder):
    none = table([(1, "a", "aa", 1)]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_the_stages_follow_each_other(spark, table, folder, tmp_path):
    rows = [(k, said(k, lang, 60), lang, 1) for k, lang in enumerate(["aa", "bb"] * 40)]
    copies = [(100 + k, rows[k][1], rows[k][2], 1) for k in range(9)]
    unwanted = [(200, said(900, "aa", 30), "aa", 1), (201, "12", None, 2)]
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    table([*rows, *copies, *unwanted]).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(range(80))
