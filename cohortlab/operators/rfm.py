"""Recency / frequency / monetary scoring and the six fixed customer segments.

Recency is measured in whole seconds from the analysis anchor and spend in whole
cents, so quartile edges and the comparisons against them are exact. The per-person
table is materialised once; the edges are exact interpolated quantiles taken from it
by a distributed sort (``exact_quantile_edges``), and only those few numbers reach
the driver. The anchor reaches the per-person rows as a scalar subquery.

Quartile bins split by value, not by row count: ``bin = 1 + (edges strictly below the
value)``, so ties share a score and repeated edges leave some bins empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, cents, money_mean, percent, rounded_ratio
from cohortlab.functions.timestamps import SECONDS_PER_DAY, seconds_between
from cohortlab.operators.customers import PERSON, TS, anchor_value, latest_order_state
from cohortlab.operators.master import MONEY_SUM
from cohortlab.operators.sequence import exact_quantile_edges, sequence_numbers
from cohortlab.plans.storage import materialize

# The six segment labels, in the order their rules are tried.
LOYAL_ACTIVE = "Loyal Active"
LOYAL_LAPSED = "Loyal Lapsed"
HIGH_VALUE_ACTIVE = "High-Value New/Active"
HIGH_VALUE_LAPSED = "High-Value Lapsed (At Risk)"
LOW_VALUE_ACTIVE = "Low-Value Active"
LOW_VALUE_LAPSED = "Low-Value Lapsed"

SEGMENT_COLUMNS = (
    PERSON,
    "recency_days",
    "frequency",
    "monetary",
    "R_score",
    "M_score",
    "is_repeat",
    "segment",
)

# Whole-number units in which each metric's quantiles are taken, and their divisor.
METRIC_UNITS: dict[str, tuple[str, int]] = {
    "recency_days": ("recency_seconds", SECONDS_PER_DAY),
    "monetary": ("monetary_cents", 100),
    "frequency": ("frequency", 1),
}


def person_metrics(valid: DataFrame) -> DataFrame:
    """RFM metrics per person, with the whole-number columns used for scoring.

    The anchor is the latest valid purchase, taken before any person is dropped.
    Persons whose orders all lack revenue are left out.
    """
    anchor = anchor_value(valid)
    per_person = valid.groupBy(PERSON).agg(
        F.max(TS).alias("last_ts"),
        F.count("order_id").alias("frequency"),
        F.sum("order_revenue").cast(MONEY_SUM).alias("monetary"),
    )
    recency = seconds_between(F.col("last_ts"), anchor)
    return per_person.where(F.col("monetary").isNotNull()).select(
        PERSON,
        (recency / F.lit(SECONDS_PER_DAY)).cast("double").alias("recency_days"),
        "frequency",
        "monetary",
        recency.cast("long").alias("recency_seconds"),
        cents(F.col("monetary")).alias("monetary_cents"),
    )


def rfm_metrics(valid: DataFrame) -> DataFrame:
    """Recency in fractional days, order count and exact spend of each person."""
    return person_metrics(valid).select(PERSON, "recency_days", "frequency", "monetary")


def metric_edges(metrics: DataFrame, columns: list[str], q: int = 4) -> dict[str, list]:
    """Exact quantile edges of metrics, each in its whole-number unit (seconds, cents)."""
    units = {name: F.col(METRIC_UNITS.get(name, (name, 1))[0]) for name in columns}
    return exact_quantile_edges(metrics, units, q)


def _scored_rows(metrics: DataFrame) -> DataFrame:
    """Persons with a parsed time, materialised: edges and scores all read them."""
    return materialize(metrics.where(F.col("recency_days").isNotNull()))


def rfm_quantile_edges(valid: DataFrame) -> DataFrame:
    """The exact quartile edges of recency (days) and spend, as one row."""
    rows = _scored_rows(person_metrics(valid))
    edges = metric_edges(rows, ["recency_days", "monetary"])
    recency, spend = edges["recency_days"], edges["monetary"]
    values = [None if e is None else e / SECONDS_PER_DAY for e in recency]
    values += [None if e is None else e / 100 for e in spend]
    names = [f"r_edge_{k}" for k in (1, 2, 3)] + [f"m_edge_{k}" for k in (1, 2, 3)]
    schema = ", ".join(f"{name} double" for name in names)
    return valid.sparkSession.createDataFrame([tuple(values)], schema)


def quantile_bin(value: Column, edges: list[float | None]) -> Column:
    """``1 + number of edges strictly below value``."""
    total = F.lit(1)
    for edge in edges:
        total = total + F.when(value > F.lit(edge), 1).otherwise(0)
    return total.cast("int")


def quantile_scores(
    metrics: DataFrame, column: str = "monetary", q: int = 4, reverse: bool = False
) -> DataFrame:
    """Score a metric from 1 to ``q`` by the exact quantile bin of each value.

    ``metrics`` is ``person_metrics`` output (or any frame with ``column`` and the
    person id); rows with NULL in the column are left out before edges are taken.
    """
    unit_col, _ = METRIC_UNITS.get(column, (column, 1))
    rows = materialize(metrics.where(F.col(column).isNotNull()))
    bin_ = quantile_bin(F.col(unit_col).cast("double"), metric_edges(rows, [column], q)[column])
    score = (F.lit(q + 1) - bin_) if reverse else bin_
    return rows.select(
        PERSON,
        F.col(column).cast("double").alias("value"),
        score.cast("int").alias("score"),
    )


def segment_label(is_repeat: Column, r_score: Column, m_score: Column) -> Column:
    """The six fixed segments; repeat status outranks spend."""
    active = r_score >= 3
    return (
        F.when(is_repeat & active, LOYAL_ACTIVE)
        .when(is_repeat, LOYAL_LAPSED)
        .when((m_score == 4) & active, HIGH_VALUE_ACTIVE)
        .when(m_score == 4, HIGH_VALUE_LAPSED)
        .when(active, LOW_VALUE_ACTIVE)
        .otherwise(LOW_VALUE_LAPSED)
    )


def score_segments(metrics: DataFrame) -> DataFrame:
    """Quartile scores and segments for ``person_metrics`` rows."""
    rows = _scored_rows(metrics)
    edges = metric_edges(rows, ["recency_days", "monetary"])
    r_score = F.lit(5) - quantile_bin(F.col("recency_seconds").cast("double"), edges["recency_days"])
    m_score = quantile_bin(F.col("monetary_cents").cast("double"), edges["monetary"])
    scored = rows.select(
        PERSON,
        "recency_days",
        "frequency",
        "monetary",
        r_score.cast("int").alias("R_score"),
        m_score.alias("M_score"),
        (F.col("frequency") > 1).alias("is_repeat"),
    )
    return scored.withColumn(
        "segment", segment_label(F.col("is_repeat"), F.col("R_score"), F.col("M_score"))
    )


def rfm_segments(valid: DataFrame) -> DataFrame:
    """Every person with a parsed time and some spend, scored and segmented."""
    return score_segments(person_metrics(valid))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Size, exact mean spend, mean recency and share of each segment, largest first."""
    seconds = F.rint(F.col("recency_days") * SECONDS_PER_DAY).cast("long")
    groups = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum(cents(F.col("monetary"))).alias("cents"),
        F.sum(seconds).alias("seconds"),
    )
    everyone = F.sum("num_customers").over(Window.partitionBy())  # six rows at most
    return groups.select(
        "segment",
        "num_customers",
        money_mean(F.col("cents"), F.col("num_customers"), 1, HALF_EVEN).alias("avg_monetary"),
        rounded_ratio(
            F.col("seconds"), F.col("num_customers") * SECONDS_PER_DAY, 1, HALF_EVEN
        ).alias("avg_recency_days"),
        percent(F.col("num_customers"), everyone, 2, HALF_EVEN).alias("pct"),
    ).orderBy(F.desc("num_customers"), "segment")


def segment_ranking(summary: DataFrame) -> DataFrame:
    """Persons per segment, largest first, for the bar chart."""
    return summary.select("segment", "num_customers").orderBy(F.desc("num_customers"), "segment")


def rfm_segments_by_state(valid: DataFrame, segments: DataFrame) -> DataFrame:
    """Persons per state and segment; each person sits in their latest order's state."""
    placed = segments.select(PERSON, "segment").join(latest_order_state(valid), PERSON)
    cells = placed.groupBy("customer_state", "segment").agg(
        F.count(F.lit(1)).alias("num_customers")
    )
    state_total = F.sum("num_customers").over(Window.partitionBy("customer_state"))
    return cells.withColumn(
        "pct_of_state", percent(F.col("num_customers"), state_total, 2, HALF_EVEN)
    )


def orders_as_of(valid: DataFrame, as_of: Column) -> DataFrame:
    """Valid orders with a parsed purchase time at or before ``as_of``."""
    return valid.where(F.col(TS).isNotNull() & (F.col(TS) <= as_of))


def rfm_segments_as_of(valid: DataFrame, as_of: Column) -> DataFrame:
    """RFM segments as they stood at ``as_of``, from the orders known by then."""
    return rfm_segments(orders_as_of(valid, as_of))


def segment_migration(valid: DataFrame, from_ts: Column, to_ts: Column) -> DataFrame:
    """Persons per (segment at ``from_ts``, segment at ``to_ts``); NULL means new since.

    One aggregate gives each person's figures at both times, so the orders are read once
    and the two segmentations need no join.
    """
    moments = {"from": from_ts, "to": to_ts}
    flagged = valid.withColumns({f"in_{at}": F.col(TS) <= as_of for at, as_of in moments.items()})
    figures = [
        figure
        for at in moments
        for figure in (
            F.max(F.when(F.col(f"in_{at}"), F.col(TS))).alias(f"{at}_last"),
            F.count(F.when(F.col(f"in_{at}"), F.col("order_id"))).alias(f"{at}_orders"),
            cents(F.sum(F.when(F.col(f"in_{at}"), F.col("order_revenue"))).cast(MONEY_SUM)).alias(f"{at}_spend"),
        )
    ]
    persons = materialize(flagged.groupBy(PERSON).agg(*figures))
    values = {}
    for at in moments:
        anchor = persons.agg(F.max(f"{at}_last")).scalar()
        recency = seconds_between(F.col(f"{at}_last"), anchor).cast("long")
        values[f"{at}_recency"] = F.when(F.col(f"{at}_spend").isNotNull(), recency)
        values[f"{at}_spend"] = F.col(f"{at}_spend")
    edges = exact_quantile_edges(persons, values, 4)

    def segment(at: str) -> Column:
        recency, spend = (values[f"{at}_{name}"].cast("double") for name in ("recency", "spend"))
        r_score = F.lit(5) - quantile_bin(recency, edges[f"{at}_recency"])
        m_score = quantile_bin(spend, edges[f"{at}_spend"])
        label = segment_label(F.col(f"{at}_orders") > 1, r_score, m_score)
        return F.when(F.col(f"{at}_spend").isNotNull(), label).alias(f"{at}_segment")

    return (
        persons.select(segment("from"), segment("to"))
        .where(F.col("to_segment").isNotNull())
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Total spend per segment and its share of all spend."""
    groups = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("monetary").cast(MONEY_SUM).alias("total_monetary"),
    )
    everything = F.sum(cents(F.col("total_monetary"))).over(Window.partitionBy())  # six rows
    return groups.withColumn(
        "pct_of_revenue", percent(cents(F.col("total_monetary")), everything, 2, HALF_EVEN)
    )


def win_back_candidates(segments: DataFrame, segment: str = HIGH_VALUE_LAPSED) -> DataFrame:
    """Members of ``segment`` ranked by spend (largest first, ties by person id).

    The rank is global, so it is computed by a range-partitioned sort rather than an
    unpartitioned window; every member is returned.
    """
    members = segments.where(F.col("segment") == segment).select(
        PERSON, "recency_days", "monetary"
    )
    key = F.struct((-cents(F.col("monetary"))).alias("spend"), F.col(PERSON).alias("id"))
    ranked = sequence_numbers(members, key, seq_col="value_rank")
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables. Bins use ceil(4 * percent_rank), which equals the
# interpolated-edge rule on exact values, as an independent check.
# ---------------------------------------------------------------------------

_METRICS_TEMPLATE_SQL = """
metrics AS (
    SELECT customer_unique_id,
        date_diff('second', max(order_purchase_ts),
                  (SELECT max(order_purchase_ts) FROM {source})) AS recency_seconds,
        count(DISTINCT order_id) AS frequency,
        sum(order_revenue) AS monetary
    FROM {source} GROUP BY customer_unique_id
    HAVING sum(order_revenue) IS NOT NULL
)"""

PERSON_METRICS_CTES_SQL = f"{_METRICS_TEMPLATE_SQL.format(source='valid')}"

RFM_METRICS_SQL = f"""WITH {PERSON_METRICS_CTES_SQL}
SELECT customer_unique_id, recency_seconds / 86400.0 AS recency_days, frequency, monetary
FROM metrics"""

RFM_QUANTILE_EDGES_SQL = f"""WITH {PERSON_METRICS_CTES_SQL}
SELECT
    quantile_cont(recency_seconds::DOUBLE, 0.25) / 86400.0 AS r_edge_1,
    quantile_cont(recency_seconds::DOUBLE, 0.5) / 86400.0 AS r_edge_2,
    quantile_cont(recency_seconds::DOUBLE, 0.75) / 86400.0 AS r_edge_3,
    quantile_cont((monetary * 100)::DOUBLE, 0.25) / 100.0 AS m_edge_1,
    quantile_cont((monetary * 100)::DOUBLE, 0.5) / 100.0 AS m_edge_2,
    quantile_cont((monetary * 100)::DOUBLE, 0.75) / 100.0 AS m_edge_3
FROM metrics WHERE recency_seconds IS NOT NULL"""

QUANTILE_SCORES_SQL = f"""WITH {PERSON_METRICS_CTES_SQL},
edges AS (
    SELECT quantile_cont((monetary * 100)::DOUBLE, [0.25, 0.5, 0.75]) AS e FROM metrics
)
SELECT customer_unique_id, monetary::DOUBLE AS value,
    (1 + ((monetary * 100)::DOUBLE > e[1])::INTEGER + ((monetary * 100)::DOUBLE > e[2])::INTEGER
       + ((monetary * 100)::DOUBLE > e[3])::INTEGER)::INTEGER AS score
FROM metrics, edges"""

_SCORING_SQL = """
scored AS (
    SELECT customer_unique_id, recency_seconds / 86400.0 AS recency_days, frequency, monetary,
        recency_seconds,
        (5 - greatest(1, ceil(4 * percent_rank() OVER (ORDER BY recency_seconds))))::INTEGER
            AS R_score,
        greatest(1, ceil(4 * percent_rank() OVER (ORDER BY monetary)))::INTEGER AS M_score,
        frequency > 1 AS is_repeat
    FROM metrics WHERE recency_seconds IS NOT NULL
),
segments AS (
    SELECT *, CASE
        WHEN is_repeat AND R_score >= 3 THEN 'Loyal Active'
        WHEN is_repeat THEN 'Loyal Lapsed'
        WHEN M_score = 4 AND R_score >= 3 THEN 'High-Value New/Active'
        WHEN M_score = 4 THEN 'High-Value Lapsed (At Risk)'
        WHEN R_score >= 3 THEN 'Low-Value Active'
        ELSE 'Low-Value Lapsed' END AS segment
    FROM scored
)"""

SEGMENTS_CTES_SQL = f"{PERSON_METRICS_CTES_SQL},{_SCORING_SQL}"

RFM_SEGMENTS_SQL = f"""WITH {SEGMENTS_CTES_SQL}
SELECT customer_unique_id, recency_days, frequency, monetary, R_score, M_score, is_repeat, segment
FROM segments"""

_HALF_EVEN_SQL = (
    "(CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
    "THEN {n} // {d} + 1 ELSE {n} // {d} END)"
)

RFM_SUMMARY_SQL = f"""WITH {SEGMENTS_CTES_SQL},
groups AS (
    SELECT segment, count(*) AS num_customers, sum((monetary * 100)::BIGINT) AS c,
        sum(recency_seconds) AS s, sum(count(*)) OVER () AS total
    FROM segments GROUP BY segment
)
SELECT segment, num_customers,
    {_HALF_EVEN_SQL.format(n="c", d="(10 * num_customers)")} / 10.0 AS avg_monetary,
    {_HALF_EVEN_SQL.format(n="(10 * s)", d="(86400 * num_customers)")} / 10.0 AS avg_recency_days,
    {_HALF_EVEN_SQL.format(n="(10000 * num_customers)", d="total")} / 100.0 AS pct
FROM groups ORDER BY num_customers DESC, segment"""

SEGMENT_RANKING_SQL = f"""WITH {SEGMENTS_CTES_SQL}
SELECT segment, count(*) AS num_customers FROM segments GROUP BY segment
ORDER BY num_customers DESC, segment"""

RFM_SEGMENTS_BY_STATE_SQL = f"""WITH {SEGMENTS_CTES_SQL},
latest AS (
    SELECT customer_unique_id, customer_state FROM (
        SELECT customer_unique_id, customer_state,
            row_number() OVER (PARTITION BY customer_unique_id
                               ORDER BY order_purchase_ts DESC NULLS LAST, order_id DESC) AS rn
        FROM valid) WHERE rn = 1
),
cells AS (
    SELECT l.customer_state, s.segment, count(*) AS num_customers
    FROM segments s JOIN latest l USING (customer_unique_id)
    GROUP BY ALL
),
shares AS (SELECT *, 10000 * num_customers AS n,
                  sum(num_customers) OVER (PARTITION BY customer_state) AS d FROM cells)
SELECT customer_state, segment, num_customers, {_HALF_EVEN_SQL.format(n="n", d="d")} / 100.0
    AS pct_of_state
FROM shares"""

SEGMENT_REVENUE_SQL = f"""WITH {SEGMENTS_CTES_SQL},
groups AS (
    SELECT segment, count(*) AS num_customers, sum(monetary) AS total_monetary
    FROM segments GROUP BY segment
),
shares AS (SELECT *, (10000 * total_monetary * 100)::BIGINT AS n,
                  (sum(total_monetary) OVER () * 100)::BIGINT AS d FROM groups)
SELECT segment, num_customers, total_monetary,
    {_HALF_EVEN_SQL.format(n="n", d="d")} / 100.0 AS pct_of_revenue
FROM shares"""

WIN_BACK_CANDIDATES_SQL = f"""WITH {SEGMENTS_CTES_SQL}
SELECT customer_unique_id, recency_days, monetary,
    row_number() OVER (ORDER BY monetary DESC, customer_unique_id)::INTEGER AS value_rank
FROM segments WHERE segment = 'High-Value Lapsed (At Risk)'"""

# Segments as they stood half a year (180 days) before the latest valid purchase.
_AS_OF_CTES_SQL = f"""valid_as_of AS (
    SELECT * FROM valid
    WHERE order_purchase_ts IS NOT NULL
      AND order_purchase_ts <= (SELECT max(order_purchase_ts) FROM valid) - INTERVAL 180 DAY
),{_METRICS_TEMPLATE_SQL.format(source='valid_as_of')},{_SCORING_SQL}"""

RFM_SEGMENTS_AS_OF_SQL = f"""WITH {_AS_OF_CTES_SQL}
SELECT customer_unique_id, recency_days, frequency, monetary, R_score, M_score, is_repeat, segment
FROM segments"""

SEGMENT_MIGRATION_SQL = f"""WITH {_AS_OF_CTES_SQL},
before AS (SELECT customer_unique_id, segment AS from_segment FROM segments),
valid_now AS (SELECT * FROM valid WHERE order_purchase_ts IS NOT NULL),
{_METRICS_TEMPLATE_SQL.format(source='valid_now').replace('metrics AS', 'metrics_now AS').strip()},
{_SCORING_SQL.replace('FROM metrics', 'FROM metrics_now').replace('scored AS', 'scored_now AS').replace('FROM scored', 'FROM scored_now').replace('segments AS', 'segments_now AS').strip()}
SELECT b.from_segment, n.segment AS to_segment, count(*) AS num_customers
FROM segments_now n LEFT JOIN before b USING (customer_unique_id)
GROUP BY ALL"""
