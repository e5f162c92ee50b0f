"""Finding secrets in texts, with a trigram index in front of the regular expressions.

From each rule's expression a Boolean query of trigrams is derived: any text that the rule
matches has all trigrams of at least one alternative. One scan stores for each trigram the
texts that contain it (the postings). Intersecting them leaves few candidates, and only
those meet the expression. A rule from which no trigram follows runs over every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as kind
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.decontamination import text_key
from cohortlab.plans.storage import materialize

#: Characters in the parts that a text is cut into to reach a place without counting from its start.
PART_CHARS = 1000


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds that every scan reports first, in this order.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: Further kinds that rarely match anything but a secret.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _literals(parsed) -> list[list[str]]:
    """Alternatives of an expression, each as the literal runs that a match must contain.

    An empty run stands for text that is not literal.
    """
    found = [[""]]
    for op, value in parsed:
        if op is kind.LITERAL:
            found = [[*runs[:-1], runs[-1] + chr(value)] for runs in found]
            continue
        if op is kind.SUBPATTERN:
            choices = _literals(value[3])
        elif op is kind.BRANCH:
            choices = [runs for branch in value[1] for runs in _literals(branch)]
        elif op is kind.MAX_REPEAT and value[:2] == (0, 1):
            choices = [[""], *_literals(value[2])]
        else:
            choices = [["", ""]]
        found = [
            [*runs[:-1], runs[-1] + more[0], *more[1:]] for runs in found for more in choices
        ]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Trigram sets, in lower case, one of which every match has whole; None if none follow."""
    alternatives = {
        frozenset(run[k : k + 3].lower() for run in runs for k in range(len(run) - 2))
        for runs in _literals(parser.parse(pattern))
    }
    return sorted(alternatives, key=sorted) if all(alternatives) else None


def candidates(docs: DataFrame, rules: Sequence[SecretRule], text_col: str = "text") -> DataFrame:
    """(doc, rules): for each text that some indexed rule may match, the names of such rules."""
    queries = {rule.name: trigram_query(rule.pattern) for rule in rules}
    wanted = [
        (trigram, name, k, len(alternative))
        for name, query in queries.items()
        for k, alternative in enumerate(query or ())
        for trigram in sorted(alternative)
    ]
    trigrams = sorted({row[0] for row in wanted})
    lowered = docs.select(
        text_key(F.col(text_col)).alias("doc"), F.lower(text_col).alias("lowered")
    )
    present = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams))
    postings = materialize(
        lowered.select("doc", F.explode(F.array_compact(present)).alias("trigram")).distinct()
    )
    asked = docs.sparkSession.createDataFrame(
        wanted, "trigram string, rule string, alternative int, needed int"
    )
    return (
        postings.join(F.broadcast(asked), "trigram")  # a few rows for each rule
        .groupBy("doc", "rule", "alternative", "needed")
        .agg(F.count(F.lit(1)).alias("present"))
        .where("present = needed")
        .groupBy("doc")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of ``values`` combined with all before it.

    Every pass doubles how far back the elements reach, so a long array takes few passes.
    """
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size(values))
    return F.aggregate(
        steps,
        values,
        lambda done, step: F.transform(
            done, lambda x, k: F.when(k >= step, combine(x, F.get(done, k - step))).otherwise(x)
        ),
    )


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """(start, rank, end, kind) of the rule's matches, in code points."""
    matches = F.struct(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("checked"),
        F.split(text, rule.pattern, -1).alias("gaps"),
    )

    def steps(m: Column) -> Column:
        return F.transform(m["found"], lambda found, k: F.length(F.get(m["gaps"], k)) + F.length(found))

    def described(m: Column, ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, k: F.struct(
                (end - F.length(F.get(m["found"], k))).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(rule.name).alias("kind"),
                (F.length(F.get(m["checked"], k)) >= rule.least).alias("kept"),
            ),
        )

    def spans(m: Column) -> Column:
        ends = _bound(steps(m), lambda sizes: _running(sizes, lambda x, before: x + before))
        return _bound(ends, lambda ends: described(m, ends))

    return F.filter(_bound(matches, spans), lambda x: x["kept"])


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def _found(
    docs: DataFrame, rules: Sequence[SecretRule], keep: Sequence[str], text_col: str
) -> DataFrame:
    """The ``keep`` columns, ``_text``, and the spans of each rule in a column of its name."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    shortlist = materialize(candidates(docs, rules, text_col)).withColumnsRenamed(
        {"doc": "_doc", "rules": "_rules"}
    )
    rows = docs.select(
        *(F.col(name).alias(f"_keep_{name}") for name in keep),
        text.alias("_text"), text_key(F.col(text_col)).alias("_doc"),
    ).join(shortlist, "_doc", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,kept:boolean>>")
    found = []
    for rank, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            asked = F.array_contains("_rules", rule.name)
        else:
            asked = F.col("_text").rlike(rule.pattern)
        spans = F.when(asked, _spans(F.col("_text"), rule, rank)).otherwise(none)
        found.append(spans.alias(f"_spans_{rule.name}"))
    return rows.select(*(f"_keep_{name}" for name in keep), "_text", *found)


def secret_spans(
    docs: DataFrame,
    more_rules: Sequence[SecretRule] = MORE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where secrets stand in each text.

    One row per row of ``docs``: its id, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of those spans) and ``spans`` with those of ``more_rules`` too.
    A span is ``kind:start:end`` in code points, end exclusive; spans are sorted by start, then
    by the order of the rules, and comma-joined. Matches of a rule do not overlap. Null texts
    count as empty; repeated rows are kept; other columns are ignored.
    """
    rules = (*BASE_RULES, *more_rules)
    base = [f"_spans_{rule.name}" for rule in BASE_RULES]
    return _found(docs, rules, [id_col], text_col).select(
        F.col(f"_keep_{id_col}").alias(id_col),
        *(F.size(f"_spans_{rule.name}").cast("long").alias(f"n_{rule.name}") for rule in BASE_RULES),
        F.sha2(_joined(F.array_sort(F.concat(*base))), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat(*(f"_spans_{rule.name}" for rule in rules)))).alias("spans"),
    )


def _between(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given in ``parts``; only those parts
    are looked at."""
    first = F.floor(start / PART_CHARS).cast("int")
    held = F.slice(parts, first + 1, F.ceil(end / PART_CHARS).cast("int") - first)
    return F.when(end > start, F.substring(F.array_join(held, ""), start - first * PART_CHARS + 1, end - start)).otherwise("")


def _up_to(span: Column, k: Column, m: Column, mask: str) -> Column:
    """The text since earlier spans and a mask, or nothing if ``span`` overlaps with them."""
    done = F.when(k > 0, F.get(m["covered"], k - 1)).otherwise(0)
    return F.when(span["start"] < done, "").otherwise(F.concat(_between(m["parts"], done, span["start"]), F.lit(mask)))


def mask_secrets(
    docs: DataFrame,
    more_rules: Sequence[SecretRule] = MORE_RULES,
    text_col: str = "text",
    mask: str = "[secret]",
) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all columns and rows stay.

    Secrets that overlap are replaced together. Texts without secrets, null ones too, come back
    as they were.
    """
    rules = (*BASE_RULES, *more_rules)
    spans = F.array_sort(F.concat(*(f"_spans_{rule.name}" for rule in rules)))
    covered = _running(F.transform("_spans", lambda x: x["end"]), F.greatest)
    masked = _bound(
        F.struct(covered.alias("covered"), F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0)).alias("parts")),
        lambda m: F.concat(
            F.array_join(F.transform("_spans", lambda span, k: _up_to(span, k, m, mask)), ""),
            _between(m["parts"], F.element_at(m["covered"], -1), F.length("_text")),
        ),
    )
    rows = _found(docs, rules, docs.columns, text_col).withColumn("_spans", spans)
    kept = F.col(f"_keep_{text_col}")
    return rows.select(
        *(
            (F.when(F.size("_spans") > 0, masked).otherwise(kept) if name == text_col else F.col(f"_keep_{name}"))
            .alias(name)
            for name in docs.columns
        )
    )
