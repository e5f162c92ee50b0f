"""Finding benchmark passages in training documents with a positional index.

Every benchmark item is cut into phrases of consecutive words. The rarest words of each
phrase, counted over all documents, are its index terms. One scan of the documents stores
the positions of those terms (the postings), each with the words around it. A phrase is
looked up by shifting the posting lists of its terms by their place in the phrase and
intersecting them; what is left is compared word by word with the stored surroundings.
Where a phrase does not stand but most of its words do, close to their places, it is a near
match: an edited passage keeps at least one index term of some phrase, and its surroundings.
Common words are never looked up, so lists stay short and the texts are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize

#: What separates words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Index terms of a phrase, and words kept on either side of a posting.
TERMS_PER_PHRASE = 2
#: A near match lacks at most one in so many words, and the others may be so many words off.
WORDS_PER_MISSING = 4
SLACK = 3
#: Up to this many index terms are broadcast to the scan; more are joined by a shuffle.
BROADCAST_TERMS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is faster than ``translate`` but changes other letters too.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def text_key(text: Column) -> Column:
    """A digest that identifies a text; copies share their matches."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


@dataclass(frozen=True)
class PhraseIndex:
    """``phrases``: (item, phrase) rows; ``terms``: where each phrase has its index terms;
    ``postings``: (term, doc, pos, around, before) rows of the documents."""

    phrases: DataFrame
    terms: DataFrame
    postings: DataFrame


def benchmark_phrases(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct (item, phrase): runs of ``size`` words, or all words of a shorter item."""
    worded = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words"))
    length = F.least(F.lit(size), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        worded.where(F.size("words") > 0)
        .select("item", "words", length.alias("length"), F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), F.col("length")).alias("phrase"))
        .distinct()
    )


def _few_missing(words: Column) -> Column:
    """Whether ``words`` have most of the words of ``phrase``."""
    return F.size(F.array_except("phrase", words)) * WORDS_PER_MISSING <= F.size("phrase")


def _known_size(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def build_index(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 13,
) -> PhraseIndex:
    """Store the postings of all terms by which phrases of ``items`` are looked up."""
    phrases = materialize(benchmark_phrases(items, item_id_col, item_text_col, size))
    places = phrases.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("at", "term"))
    vocabulary = materialize(places.select("term").distinct())
    texts = docs.select(text_key(F.col(text_col)).alias("doc"), words_of(F.col(text_col)).alias("words"))
    counts = (
        texts.select(F.explode("words").alias("term"))
        .join(_known_size(vocabulary), "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A phrase with too many words that no document has cannot even nearly occur.
    rarest = Window.partitionBy("phrase").orderBy("n", "at")
    found = Window.partitionBy("phrase")
    terms = materialize(
        places.join(counts, "term")
        .select(
            "phrase", "at", "term",
            F.row_number().over(rarest).alias("rarity"),
            F.collect_set("term").over(found).alias("present"),
        )
        .where(_few_missing(F.col("present")) & (F.col("rarity") <= TERMS_PER_PHRASE))
        .drop("present")
    )
    around = F.slice("words", F.greatest(F.col("pos") - size + 2, F.lit(1)), 2 * size - 1)
    postings = materialize(
        texts.select("doc", "words", F.posexplode("words").alias("pos", "term"))
        .join(_known_size(materialize(terms.select("term").distinct())), "term")
        .select("term", "doc", "pos", around.alias("around"), F.least("pos", F.lit(size - 1)).alias("before"))
    )
    return PhraseIndex(phrases, terms, postings)


def _shifted(index: PhraseIndex) -> DataFrame:
    """Posting lists moved to where the phrase would start, and whether it stands there,
    exactly or nearly."""
    first = F.col("before") - F.col("at") + 1
    whole = F.slice("around", F.greatest(first, F.lit(1)), F.size("phrase")) == F.col("phrase")
    near = F.slice("around", F.greatest(first - SLACK, F.lit(1)), F.size("phrase") + 2 * SLACK)
    return (
        index.postings.join(index.terms, "term")
        .select(
            "phrase", "doc", "rarity",
            (F.col("pos") - F.col("at")).alias("start"),
            ((F.col("pos") >= F.col("at")) & whole).alias("exact"),
            _few_missing(near).alias("near"),
        )
        .where("near")  # as is every exact match
    )


def matches(index: PhraseIndex) -> DataFrame:
    """(phrase, doc, start, exact) of every exact or near occurrence, ``start`` counted in
    words from 0 (below, if a near match lacks words at the beginning of the text)."""
    terms = F.least(F.size("phrase"), F.lit(TERMS_PER_PHRASE))
    return (
        _shifted(index)
        .groupBy("phrase", "doc", "start")
        .agg(F.count_distinct("rarity").alias("terms"), F.bool_and("exact").alias("exact"))
        .select("phrase", "doc", "start", ((F.col("terms") == terms) & F.col("exact")).alias("exact"))
    )


def phrase_matches(index: PhraseIndex) -> DataFrame:
    """(phrase, doc, start) of every exact occurrence."""
    return matches(index).where("exact").drop("exact")


def proximity_matches(index: PhraseIndex) -> DataFrame:
    """(phrase, doc, start) where most words of a phrase stand close to their places, while
    the phrase itself does not stand there."""
    return matches(index).where("NOT exact").drop("exact")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 13,
    share: int = 20,
) -> DataFrame:
    """What each document has in common with the benchmark.

    One row per row of ``docs``: the ``keep`` columns, ``n_words``, ``n_hit`` (words inside any phrase that
    occurs), ``n_items`` and ``items_sha256`` (the items with such phrases: how many, and a
    digest of their sorted, comma-joined ids), and ``contaminated``: some words are hit, and
    they make up at least one in ``share``. ``n_near_items`` counts the items of which only near
    matches occur, as in edited passages; they do not contaminate. Null texts have no words; items without words
    match nothing; null item ids are not counted. Columns not named are ignored.
    """
    index = build_index(docs, items, text_col, item_id_col, item_text_col, size)
    occurring = materialize(matches(index))
    inside = F.sequence("start", F.col("start") + F.size("phrase") - 1)
    hit = (
        occurring.where("exact").select("doc", F.explode(inside).alias("pos")).distinct()
        .groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    item = F.col("item").cast("string")
    named = (
        occurring.select("doc", "phrase", "exact").distinct().join(index.phrases, "phrase")
        .groupBy("doc").agg(
            F.array_sort(F.collect_set(F.when(F.col("exact"), item))).alias("ids"),
            F.collect_set(F.when(~F.col("exact"), item)).alias("near_ids"),
        )
    )
    found = materialize(named.join(hit, "doc", "left"))
    words = F.array_remove(F.split(F.coalesce(text_col, F.lit("")), BETWEEN_WORDS), "")
    n_words, n_hit = F.col("_n_words"), F.coalesce("n_hit", F.lit(0))
    ids, near_ids = (F.coalesce(name, F.array().cast("array<string>")) for name in ("ids", "near_ids"))
    return (
        docs.select(
            *(F.col(name).alias(f"_keep_{name}") for name in keep),
            text_key(F.col(text_col)).alias("doc"),
            F.size(words).cast("long").alias("_n_words"),
        )
        .join(found, "doc", "left")
        .select(
            *(F.col(f"_keep_{name}").alias(name) for name in keep),
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (share * n_hit >= n_words)).alias("contaminated"),
            F.size(F.array_except(near_ids, ids)).cast("long").alias("n_near_items"),
        )
    )
