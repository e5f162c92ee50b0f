"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from cohortlab.llm import chat, fingerprints, language, near_duplicates, packing, pages
from cohortlab.llm import decontamination, secrets, sharding, token_counts, tokens
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORDS = "the red fox ran over old hills while seven birds sang songs about rain and été São".split()
DOCS = "doc_id long, text string, doc string, n_words long"  # the last two clash with helper names


def sentence(seed: int, n: int) -> str:
    picks = random.Random(seed)
    return " ".join(picks.choice(WORDS) + str(picks.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a very long one, blanks, control characters."""
    base = sentence(1, 200)
    near = [base.replace(base.split()[k], "changed", 1) for k in (20, 90, 150)]
    own = [sentence(k, 5 + 7 * k) for k in range(2, 40)]
    odd = [None, "", " ", "a", "x<|endoftext|>  y", "a   b \n\n c", "\x1f a", sentence(99, 30_000), "。" * 50]
    return [base, base, base.upper(), *near, *own, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    rows += [(None, "no id", None, None), (3, texts[3], "x", 1), (3, texts[3], "x", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, tokenizer):
    got = Counter(map(tuple, token_counts.token_counts(docs, tokenizer).collect()))
    want = Counter()
    for row in docs.collect():
        n = len(encoded(tokenizer, row.text))
        want[row.doc_id, len((row.text or "").encode()), n, n > 512] += 1
    assert got == want


def test_a_long_text_between_short_ones_keeps_its_neighbours(tokenizer):
    texts = [sentence(1, 9), None, sentence(2, 500_000), sentence(3, 9), sentence(4, 9)]
    assert len(texts[2]) > 3_000_000
    want = [encoded(tokenizer, text) for text in texts]
    encoder = tokens.TokenEncoder(tokenizer)
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == want
    assert encoder.counts(pa.array(texts)).tolist() == [len(ids) for ids in want]


def test_remembered_words_are_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = tokens.TokenEncoder(tokenizer)
    text = " ".join(f"word{k} word{k}" for k in range(300)) + " " + "long" * 2000 + " " + "long" * 2000
    assert next(encoder.ids(pa.array([text]))).tolist() == encoded(tokenizer, text)
    assert 0 < len(encoder.known) < 20 and encoder.held <= 2000


def test_pieces_fill_sequences_without_gap(docs, tokenizer):
    packed = packing.pack_documents(docs, tokenizer, size=128).collect()
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    want = Counter()
    for row in docs.collect():
        ids = np.array([*encoded(tokenizer, row.text), 0], dtype="<u4")
        for start in range(0, len(ids), 128):
            piece = ids[start : start + 128]
            want[row.doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter(tuple(row)[:5] for row in packed) == want


def test_histogram_is_packed_whole():
    histogram = {k: (k * 7919) % 23 + 1 for k in range(1, 200)}
    back = Counter()
    for pattern, count in packing.pack_histogram(histogram, 256):
        assert sum(pattern) <= 256
        for length in pattern:
            back[length] += count
    assert back == histogram


def windows(text: str | None, n: int = 13) -> list[tuple[int, tuple[str, ...]]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered) if w]
    n = min(n, len(found))
    return [(k, tuple(found[k : k + n])) for k in range(len(found) - n + 1)] if n else []


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [(1, texts[0][100:400]), (1, texts[0][100:400]), (2, "A"), (3, None), (4, "!"), (None, texts[9])]
    items += [(5, "absent " * 20), (6, " ".join(texts[12].split()[3:20]))]
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    phrases = defaultdict(set)
    for item, text in items:
        for _, phrase in windows(text):
            phrases[phrase].add(item)
    want = Counter()
    for row in docs.collect():
        words = [w for _, (w,) in windows(row.text, 1)]
        hit, found = set(), set()
        for phrase, names in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if words[k] == phrase[0] and tuple(words[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= names
        ids = sorted(str(name) for name in found if name is not None)
        digest = sha256(",".join(ids).encode()).hexdigest()
        want[row.doc_id, len(words), len(hit), len(ids), digest, 0 < len(words) <= 20 * len(hit)] += 1
    assert Counter(tuple(row)[:6] for row in got.collect()) == want


def test_near_phrases_are_found(spark):
    """Edited passages are near matches; the exact phrase is none, nor are scattered words."""
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    edited = [item.replace("two", "two more"), item.replace("six", "6"), item[4:], "so " + item.replace("one", "1")]
    texts = [item, *edited, item.replace(" ", " and so on and on ")]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for word in ("one", "unheard"):  # the second is in no document
        items = spark.createDataFrame([(1, item.replace("one", word))], "item_id long, text string")
        index = decontamination.build_index(docs, items)
        assert decontamination.phrase_matches(index).count() == (word == "one")
        found = {row.doc_id: row.n_near_items for row in decontamination.contamination(docs, items).collect()}
        assert found == {0: int(word != "one"), 1: 1, 2: 1, 3: 1, 4: 1, 5: 0}
        near = decontamination.proximity_matches(index).select("doc").distinct().count()
        assert near == sum(found.values())


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_documents(docs.where("length(text) < 100000 OR text IS NULL"), shards=3).collect()
    slots, sizes, copies = defaultdict(list), Counter(), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
        copies[row.text_crc32, row["size"]].add(row.shard)
    assert len(rows) == docs.where("length(text) < 100000 OR text IS NULL").count()
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(row["size"] for row in rows)
    assert all(len(shards) == 1 for shards in copies.values())


def test_one_text_with_very_many_copies_is_split(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "same").otherwise(F.col("id").cast("string")).alias("text")
    )
    sizes = sharding.shard_documents(docs, shards=4).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    loads = [row.n for row in sizes]
    assert len(loads) == 4 and max(loads) < 1.05 * min(loads)


#: Made up for the test; none of these opens anything.
FAKE_SECRETS = [
    'password = "abcdefgh1" and token=ab, token=secret: abcdefghij',
    "é AKIAABCDEFGHIJKL AKIA12 " + "0123456789abcdef" * 2,
    "API-KEY=x apikey: 'zzzzzzzzzz' -----BEGIN RSA PRIVATE KEY-----",
    "token = " + "ab12" * 10,
]


def test_secret_spans_and_masks(spark):
    many = " é ".join(f"{k:032x} token=abcdefgh{k}" for k in range(500))  # more than a part holds
    rows = [*enumerate([*FAKE_SECRETS, "nothing here", "", None, many, FAKE_SECRETS[3] + FAKE_SECRETS[1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = [(r.name, re.compile(r.pattern, re.A), r.group, r.least) for r in (*secrets.BASE_RULES, *secrets.MORE_RULES)]
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(docs).collect()}
    for row in secrets.secret_spans(docs).collect():
        text = dict(rows)[row.doc_id]
        found = sorted(
            (m.start(), rank, m.end(), name)
            for rank, (name, pattern, group, least) in enumerate(rules)
            for m in pattern.finditer(text or "")
            if len(m[group]) >= least
        )
        assert row.spans == ",".join(f"{name}:{start}:{end}" for start, _, end, name in found)
        base = [span for span in found if span[1] < 3]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(span[1] == k for span in base) for k in range(3))
        assert row.base_sha256 == sha256(",".join(f"{name}:{start}:{end}" for start, _, end, name in base).encode()).hexdigest()
        want, done = "", 0
        for start, _, end, _ in found:
            if start >= done:
                want += text[done:start] + "[secret]"
            done = max(done, end)
        assert masked[row.doc_id] == (want + text[done:] if found else text)
    assert masked[0] == '[secret]" and token=ab, token=secret: abcdefghij'


def test_trigram_queries():
    queries = {rule.name: secrets.trigram_query(rule.pattern) for rule in secrets.BASE_RULES}
    assert queries["hex"] is None and queries["access"] == [frozenset({"aki", "kia"})]
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"]


def test_fingerprints_compare_and_locate_edits(texts):
    marks = {text: fingerprints.fingerprint(text) for text in set(texts) if text}
    assert len(set(marks.values())) == len(marks)
    old = "\n".join(sentence(k, 30) for k in range(20))
    lines = old.split("\n")
    new = "\n".join([*lines[:7], "another line", *lines[8:]])
    one, other = fingerprints.fingerprint(old), fingerprints.fingerprint(new)
    assert fingerprints.edits(one, other) == fingerprints.Edits([7], [7], [])
    assert fingerprints.likeness(one, one) == 1 and 0.8 < fingerprints.likeness(one, other) < 1


def changed(lines: list[str], picks: random.Random) -> list[str]:
    """A few paragraphs deleted, repeated, moved, swapped or rewritten."""
    lines = list(lines)
    for _ in range(picks.randrange(5)):
        k, n = picks.randrange(len(lines)), picks.randrange(len(lines) + 1)
        match picks.randrange(4):
            case 0 if len(lines) > 1:
                del lines[k]
            case 1:
                lines.insert(n, lines[k])
            case 2:
                lines.insert(n - (n > k), lines.pop(k))
            case _:
                lines[k] += " changed"
    return lines


def test_edits_lead_from_one_text_to_the_other():
    picks = random.Random(5)
    for _ in range(400):
        old = [picks.choice(["", "same", sentence(k, 4), sentence(k + 1, 9)]) for k in range(picks.randrange(1, 40))]
        new = changed(old, picks)
        found = fingerprints.edits(*(fingerprints.fingerprint("\n".join(lines)) for lines in (old, new)))
        left = [line for k, line in enumerate(new) if k not in {*found.added, *found.moved}]
        moved = Counter(new[k] for k in found.moved)
        assert Counter(new[k] for k in found.added) == Counter(new) - Counter(old)
        assert Counter(old[k] for k in found.deleted) == Counter(old) - Counter(new)
        rest = [line for k, line in enumerate(old) if k not in found.deleted]
        assert Counter(left) + moved == Counter(rest)
        steps = iter(rest)
        assert all(line in steps for line in left)  # in the same order
    unique = [str(k) for k in range(12)]
    for _ in range(50):  # no fewer paragraphs could have moved
        new = picks.sample(unique, len(unique))
        longest = [1] * len(new)
        for k, line in enumerate(new):
            longest[k] += max((longest[j] for j in range(k) if int(new[j]) < int(line)), default=0)
        found = fingerprints.edits(*(fingerprints.fingerprint("\n".join(lines)) for lines in (unique, new)))
        assert len(found.moved) == len(new) - max(longest) and not found.added + found.deleted


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_near_duplicates_equal_brute_force(spark, docs, threshold):
    base = sentence(7, 100).split()  # more and more words of it are replaced
    more = [(500 + k, " ".join([f"new{k}", *base[:50], *(f"x{k}{j}" for j in range(k)), *base[50 + k :]]), "x", 1) for k in range(30)]
    docs = docs.union(spark.createDataFrame(more, DOCS))
    grams = {}
    rows = docs.collect()
    for row in rows:
        words = re.findall(r"\w+", (row.text or "").lower())
        runs = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
        grams[row.doc_id, row.text] = frozenset(runs) if words else frozenset([row.text or ""])
    sets = list(set(grams.values()))
    linked = {
        one: [o for o in sets if o != one and len(one & o) >= threshold * len(one | o)] for one in sets
    }
    got = near_duplicates.near_duplicates(docs, threshold=threshold).collect()
    assert len(got) == len(rows)
    by_id = defaultdict(set)
    for row in got:
        by_id[row.doc_id].add((row.class_id, row.n_links))
    for (doc_id, _), own in grams.items():
        reached, todo = {own}, [own]
        while todo:
            more = [o for o in linked[todo.pop()] if o not in reached]
            reached.update(more)
            todo += more
        ids = [i for (i, _), g in grams.items() if g in reached and i is not None]
        assert by_id[doc_id] == {(min(ids, default=None), len(linked[own]))}


def test_blocks_find_the_same_links(docs, monkeypatch):
    whole = Counter((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 150)
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 2)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()) == whole


def test_a_chain_of_weakly_linked_texts_is_not_compared_whole(spark, monkeypatch):
    """Each text shares half of its words with the next one: many common bands, no near duplicate."""
    picks = [sentence(1000 + k, 60) for k in range(401)]
    rows = [(k, f"{picks[k]} {picks[k + 1]}") for k in range(400)]
    sets = []
    components = near_duplicates.connected_components

    def watched(edges):
        sets.append(components(edges).cache())
        return sets[-1]

    monkeypatch.setattr(near_duplicates, "connected_components", watched)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("n_links > 0 OR class_id <> doc_id").count() == 0
    assert max([row["count"] for row in sets[0].groupBy("component").count().collect()], default=0) < 10


def test_language_of_unseen_texts(spark):
    sounds = {"aa": "ka lo mi ru ta".split(), "bb": "sch ein ung ver ber".split(), "cc": "ção ei nh ou ar".split()}
    picks = random.Random(4)

    def said(lang: str) -> str:
        return " ".join("".join(picks.choices(sounds[lang], k=3)) for _ in range(12))

    rows = [(k, said(lang), lang) for k in range(80) for lang in sounds]
    labelled = spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string")
    model = language.train(labelled)
    assert np.mean([model.predict(text)[0] == lang for lang in sounds for text in [said(lang) for _ in range(50)]]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, rows[0][1] * 20_000)], "doc_id long, text string")
    found = {row.doc_id: row for row in language.identify(odd, model).collect()}
    assert all(found[k].lang_pred == "und" and found[k].rejected for k in (1, 2, 3))
    assert found[4].lang_pred == "aa" and not found[4].rejected


def test_main_text_of_pages(spark):
    html = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li>menu</ul></nav>'
        '<div class="ad">buy</div><article><h1>A &amp; B</h1><p>one <b>two</b><br> three<p>four'
        '<div class="comments">me too</div></article><footer>&copy; x</footer></body></html>'
    )
    assert pages.main_text(html) == "A & B\none two three\nfour"
    assert pages.main_text(None) == pages.main_text("") == ""
    plain = "<body><div><i>Site {0}</i> of ours</div><section>Text {1}</section></body>"
    rows = [(k, "http://a.example/x", plain.format(1, k)) for k in range(12)] + [(99, None, plain.format(2, 3)), (98, "", None)]
    texts = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Text 3" and texts[99] == "Site 2 of ours\nText 3" and texts[98] == ""


@pytest.mark.parametrize(
    "html",
    [
        '<div class="no-sidebar"><article>{}</article></div>',
        '<div class="sidebar"><article>{}</article></div>(c)',
        '<main id="search"><article class="post comments-open"><div>{}</div></article></main>',
        '<article class="comments">{}</article>',
        '<article><section id="related-work">{}</section></article>',
        '<article><section id="comments">{}</section><div class="share">Share</div></article>',
        '<article>{}</article><div class="related-posts"><article>Next</article></div>',
        '<main>{}<div id="comments" class="comments-area"><article class="comment"><p>Me too</p></article></div></main>',
    ],
)
def test_names_do_not_hide_the_article(html):
    prose = '<h2 id="search-results">Results</h2><p class="notice">Some were found.</p>'
    assert pages.main_text(f"<body><nav>Menu</nav>{html.format(prose)}</body>") == "Results\nSome were found."


@pytest.mark.parametrize(
    "box",
    ['<section id="comments"><p>{}</p></section>', '<div class="user-comments"><h3>{}</h3><p>{}</p></div>']
    + [f'<div class="{name}"><p>{{}}</p></div>' for name in ("cookie-notice", "promo", "banner", "newsletter", "widget box")],
)
def test_named_boxes_with_prose_leave_the_article(box):
    html = f"<body><main><h1>Title</h1><p>Text.</p>{box.replace('{}', 'Not part of it.')}<p>More.</p></main></body>"
    assert pages.main_text(html) == "Title\nText.\nMore."


def test_pages_are_taken_apart_as_they_were_put_together(spark):
    """Made-up sites: nameless boxes, menus and footers around and inside of known articles."""
    picks = random.Random(12)
    rows, want = [], {}
    for k in range(120):
        site = k % 3
        box = f"<div><h3>Letters of {site}</h3><p>Write to us.</p></div>"
        shared = [f"<ul><li>flour {n}<li>salt</ul>" for n in range(3)]  # each in a third of the articles
        parts = [(f"<p>{{}} &lt;{k}&gt; <b>w{n}</b>\n x</p>", f"{{}} <{k}> w{n} x") for n in range(picks.randrange(1, 6))]
        chosen = picks.randrange(3)
        inside = [(shared[chosen], f"flour {chosen}\nsalt"), *((a.format("é"), b.format("é")) for a, b in parts)]
        picks.shuffle(inside)
        body = [html for html, _ in inside]
        body.insert(picks.randrange(len(body) + 1), box)
        html = f"<html><body><div><a>Home {site}</a></div><article>{''.join(body)}</article><div>(c) {site}</div></body></html>"
        rows.append((k, f"https://site{site}.example/{k}", html))
        want[k] = "\n".join(text for _, text in inside)
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert {row.page_id: row.text for row in pages.main_texts(table).collect()} == want


def test_repeated_boxes_leave_the_article(spark):
    """Only their count tells the box; a much copied article keeps its own parts."""
    box = "<div>Tell <i>your</i> friends</div>"
    html = "<body><div>Visit {0}</div><main><p>Always so.</p><div>Text {1}</div>{2}</main></body>"
    rows = [(k, "http://a.example/x", html.format(k, k, box)) for k in range(12)]
    rows += [(100 + k, "http://b.example/x", html.format(k, "copied", box)) for k in range(12)]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {row.page_id: row.text for row in found}
    assert all(texts[k] == f"Always so.\nText {k}" for k in range(12))
    assert all(texts[100 + k] == "Always so.\nText copied\nTell your friends" for k in range(12))


def test_conversations_round_trip(spark, tokenizer):
    """Made-up turns; some texts contain the template's own markers."""
    said = ["hello", "<|end|>", "<\\|x|\\>", "<|>", None, "é\n|>", "</s>[INST] ok [/INST]"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c * (t > 1) + t) % 7]) for c in range(9) for t in range(2 + c % 4)]
    rows += [(1, 0, "user", "again"), (1, 0, "user", "again"), (None, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees = chat.conversation_trees(turns, tokenizer)
    want = Counter()
    for name in {row[0] for row in rows}:
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == name)
        learnt = "".join(x for _, r, x in own if r == "assistant")
        digest = sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        want[name, len(own), digest, len(learnt), sha256(learnt.encode()).hexdigest()] += 1
    assert Counter(tuple(row)[:5] for row in chat.read_conversations(trees, tokenizer).collect()) == want
    assert sum(len(row.nodes) for row in trees.collect()) < len(rows)


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(docs, items).where("contaminated OR n_hit > 0").count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert secrets.secret_spans(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert token_counts.token_counts(none, tokenizer).count() == 0
    assert fingerprints.fingerprints(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_conversations(chat.conversation_trees(turns, tokenizer), tokenizer).count() == 0
    empty_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert pages.main_texts(empty_pages).count() == 0
