"""Analytics over the raw event feed and the silver layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.rates import EXACT_TOTAL, exact_sum
from lakeops.functions.text import canonical_text
from lakeops.functions.timeparse import ISO_INSTANT_PATTERN, iso_instant, week_start, written_date
from lakeops.operators.medallion import EVENT_COLUMNS

PAYLOAD = ["user_id", "event_type", "amount", "ts"]
REASONS = ["missing_id", "missing_user_id", "missing_event_type", "missing_ts", "bad_ts"]


def validate_events(raw: DataFrame) -> DataFrame:
    """Every raw row with ``valid`` and the first failing reason (NULL when valid)."""
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("user_id").isNull(), "missing_user_id")
              .when(F.col("event_type").isNull(), "missing_event_type")
              .when(F.col("ts").isNull(), "missing_ts")
              .when(iso_instant("ts").isNull(), "bad_ts"))
    return raw.select(*EVENT_COLUMNS, reason.alias("reason")).select(
        *EVENT_COLUMNS, F.col("reason").isNull().alias("valid"), "reason")


def duplicate_id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids sent more than once with differing content: copies, versions, first and last arrival."""
    versions = (raw.filter(F.col("id").isNotNull())
                .groupBy("id", *PAYLOAD)
                .agg(F.count(F.lit(1)).alias("_c"), F.min("received_at").alias("_f"), F.max("received_at").alias("_l")))
    return (versions.groupBy("id")
            .agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("_f").alias("first_received"), F.max("_l").alias("last_received"))
            .filter(F.col("versions") >= 2))


def late_arrivals_daily(raw: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per written event date: events, events received more than ``threshold_hours`` late, largest delay."""
    instant = iso_instant("ts")
    timed = (raw.select(instant.alias("_t"), written_date("ts", instant).alias("event_date"), "received_at")
             .filter(F.col("_t").isNotNull())
             .withColumn("_delay", (F.unix_micros("received_at") - F.unix_micros("_t")) / F.lit(3_600_000_000.0)))
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > threshold_hours).alias("late_events"),
        F.max("_delay").alias("max_delay_hours"))


def event_type_variants(raw: DataFrame) -> DataFrame:
    """Each raw event_type spelling with its canonical form and row count."""
    counts = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.withColumn("canonical", canonical_text(F.col("event_type")))
            .select("event_type", "canonical", "rows",
                    (~F.col("event_type").eqNullSafe(F.col("canonical"))).alias("is_variant")))


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Events, amount and distinct users per (date, type), per date, per type and overall.

    One grouping-sets aggregation; ``grouping_id`` tells a grouped-out column
    from a real NULL date or type.
    """
    level = (F.when(F.grouping_id() == 0, "date_type").when(F.grouping_id() == 1, "date")
             .when(F.grouping_id() == 2, "type").otherwise("all"))
    return (silver.groupingSets([["event_date", "event_type"], ["event_date"], ["event_type"], []],
                                "event_date", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), exact_sum("amount").alias("amount"),
                 F.countDistinct("user_id").alias("users"), level.alias("level"))
            .select("level", "event_date", "event_type", "events", "amount", "users"))


def rolling_revenue_7d(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day purchase revenue and distinct buyers for every event date in silver.

    Silver is reduced once to one row per (date, user) with the user's
    purchase total. Distinct buyers over a sliding range cannot be counted by
    a window, so each (date, user) row is projected onto the ``days`` dates
    whose window contains it and one aggregation per target date sums
    revenue, counts distinct buyers and keeps only dates that occur in
    silver: work bounded by ``days`` x distinct (date, user) pairs, in a
    single branch so silver is computed once.
    """
    purchase = F.col("event_type") == "purchase"
    per_user_day = (silver.filter(F.col("event_date").isNotNull())
                    .groupBy("event_date", "user_id")
                    .agg(F.sum(F.when(purchase, F.col("amount").cast("decimal(18,6)"))).alias("_rev"),
                         F.max(purchase).alias("_bought")))
    spread = per_user_day.select(
        "user_id", "_rev", "_bought",
        F.posexplode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("_k", "target"))
    return (spread.groupBy("target")
            .agg(F.max(F.col("_k") == 0).alias("_present"), F.sum("_rev").alias("_rev7"),
                 F.countDistinct(F.when(F.col("_bought"), F.col("user_id"))).alias("buyers_7d"))
            .filter("_present")
            .select(F.col("target").alias("event_date"),
                    F.coalesce(F.col("_rev7").cast("double"), F.lit(0.0)).alias("revenue_7d"), "buyers_7d"))


def user_spend_summary(silver: DataFrame) -> DataFrame:
    """Per user: purchases, purchase and refund totals, net spend, first and last event date."""
    zero = F.lit(0).cast("decimal(18,6)")
    amount = F.col("amount").cast("decimal(18,6)")
    purchase = F.col("event_type") == "purchase"
    refund = F.col("event_type") == "refund"
    agg = silver.groupBy("user_id").agg(
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, amount)), zero).alias("_p"),
        F.coalesce(F.sum(F.when(refund, amount)), zero).alias("_r"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    return agg.select("user_id", "purchases", F.col("_p").cast("double").alias("purchase_amount"),
                      F.col("_r").cast("double").alias("refund_amount"),
                      (F.col("_p") + F.col("_r")).cast("double").alias("net_amount"), "first_date", "last_date")


def weekly_cohort_retention(silver: DataFrame) -> DataFrame:
    """Buyers by week of first purchase, and how many buy in each later week.

    One branch: distinct (user, week) purchase pairs, each user's cohort is
    the minimum week over that user's pairs (a window over a handful of rows
    per user), and the cohort size is the active count at offset 0, since
    every buyer is active in their cohort week.
    """
    weeks = (silver.filter((F.col("event_type") == "purchase") & F.col("event_date").isNotNull())
             .select("user_id", week_start("event_date").alias("week")).distinct())
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (with_cohort.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select("cohort_week", "week_offset", "active_users",
                                                         "cohort_size")


def approx_daily_active_users(silver: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Exact events and approximate distinct users per (date, type) from mergeable theta sketches.

    A theta sketch holds up to 2^lg_nom_entries hashes exactly, so small
    groups are counted exactly and large ones within about 1% (one sigma).
    """
    return silver.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_nom_entries))).cast("long")
        .alias("approx_users"))


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event date: exact purchase count and approximate p50/p90/p99 of amounts."""
    purchases = silver.filter((F.col("event_type") == "purchase") & F.col("event_date").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (purchases.groupBy("event_date").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
            .select("event_date", "purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with more than ``share`` of all rows, with their event counts.

    A frequent-items sketch of fixed size names the few users that may qualify, and only those are
    counted, so memory does not grow with the number of users. Its error is far below ``share``, so it
    misses none. Rows without a user are counted as one.
    """
    most = int(2 / share)
    sketch = F.expr(f"approx_top_k(user_id, {most}, {min(1_000_000, max(10_000, 50 * most))})")
    total, top = raw.agg(F.count("*"), sketch).first()
    # At most ``most`` names.
    likely = [r["item"] for r in top or [] if r["item"] is not None]
    return (raw.filter(F.col("user_id").isin(likely) | F.col("user_id").isNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("est_events"))
            .filter(F.col("est_events") > F.lit(share * total)))


def stratified_sample(raw: DataFrame, row: list[Column], fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Rows kept independently with probability ``fraction``; every event_type keeps at least one row.

    The draw is a hash of the seed and ``row``, which names a row whatever way the input is split. A type
    left empty contributes the row with its smallest draw, found by a partial aggregation.
    """
    cols = raw.columns
    drawn = raw.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(1 << 52)) / F.lit(float(1 << 52)))
    kept = drawn.filter(F.col("_u") < fraction)
    kept_types = kept.select(F.col("event_type").alias("_kept_type")).distinct()
    fallback = (drawn.groupBy("event_type").agg(F.min_by(F.struct(*cols), "_u").alias("_row"))
                .join(kept_types, F.col("event_type").eqNullSafe(F.col("_kept_type")), "left_anti")
                .select("_row.*"))
    return kept.select(*cols).unionByName(fallback)


def _visits(rows: DataFrame, keys: list[str], gap: int, last: str, totals: dict[str, Column]) -> DataFrame:
    """Join rows from ``first`` to ``last`` per key while at most ``gap`` microseconds lie between them, with ``totals`` of each visit."""
    w = Window.partitionBy(*keys).orderBy("first", last)
    before = F.max(last).over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") - before <= gap, 0).otherwise(1)
    return (rows.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(w)).groupBy(*keys, "_visit")
            .agg(F.min("first").alias("first"), F.max(last).alias("last"), *[c.alias(name) for name, c in totals.items()]).drop("_visit"))


def user_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's events of which each follows the one before by at most ``gap_minutes``.

    Events are joined within each UTC day first and the days' visits afterwards, so a very busy user is
    not sorted in one task. Events without a readable time belong to no visit.
    """
    at, gap = F.unix_micros("event_ts"), gap_minutes * 60_000_000
    # Whole partitions are sorted in memory, so an event is no wider than it must be; its totals are worked out behind the sort.
    kind = F.when(F.col("event_type") == "purchase", 2).when(F.col("event_type") == "add_to_cart", 1).otherwise(0)
    rows = silver.filter(F.col("event_ts").isNotNull()).select(
        "user_id", at.alias("first"), F.floor(at / F.lit(86_400_000_000)).alias("day"), kind.alias("kind"), "amount")
    spent = F.when(F.col("kind") == 2, F.col("amount")).otherwise(0.0).try_cast(EXACT_TOTAL)
    by_day = _visits(rows, ["user_id", "day"], gap, "first", {
        "events": F.count("*"), "cart_events": F.count_if(F.col("kind") == 1), "purchases": F.count_if(F.col("kind") == 2),
        "purchase_amount": F.sum(spent)})
    totals = {c: F.sum(c) for c in ("events", "cart_events", "purchases", "purchase_amount")}
    return _visits(by_day, ["user_id"], gap, "last", totals).select(
        "user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "events", "cart_events", "purchases", F.col("purchase_amount").cast("double").alias("purchase_amount"))


def gold_grain(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), exact_sum("amount").alias("total_amount"),
        F.countDistinct("user_id").alias("unique_users"))


# ---- DuckDB statements --------------------------------------------------------------------

_ISO = ISO_INSTANT_PATTERN.strip("^$")

EVENT_SOURCE_VALIDATION_SQL = rf"""
SELECT id, user_id, event_type, amount, ts, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN user_id IS NULL THEN 'missing_user_id'
                 WHEN event_type IS NULL THEN 'missing_event_type' WHEN ts IS NULL THEN 'missing_ts'
                 WHEN NOT regexp_full_match(ts, '{_ISO}')
                   OR try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN ts ELSE ts || 'Z' END
                               AS TIMESTAMPTZ) IS NULL THEN 'bad_ts' END AS reason
  FROM raw_events)
"""

DUPLICATE_ID_CONFLICTS_SQL = """
WITH v AS (
  SELECT id, user_id, event_type, amount, ts, count(*) AS c, min(received_at) AS f, max(received_at) AS l
  FROM raw_events WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions, min(f) AS first_received, max(l) AS last_received
FROM v GROUP BY id HAVING count(*) >= 2
"""

LATE_ARRIVALS_DAILY_SQL = rf"""
WITH t AS (
  SELECT received_at, ts,
         CASE WHEN regexp_full_match(ts, '{_ISO}') THEN try_cast(
           CASE WHEN regexp_matches(ts, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ) END AS et
  FROM raw_events
), d AS (
  SELECT try_cast(substr(ts, 1, 10) AS DATE) AS event_date,
         (epoch_us(received_at) - epoch_us(et)) / 3600000000.0 AS delay
  FROM t WHERE et IS NOT NULL
)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay > 24) AS late_events,
       max(delay) AS max_delay_hours
FROM d GROUP BY event_date
"""

HEAVY_HITTER_USERS_SQL = """
SELECT user_id, count(*) AS est_events FROM raw_events GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM raw_events)
"""

_SILVER = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, ts ASC NULLS LAST, amount ASC NULLS LAST,
                                user_id ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
  FROM raw_events
), kept AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '{iso}') THEN try_cast(
              CASE WHEN regexp_matches(ts, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ) END AS et
  FROM ranked WHERE rn = 1 AND amount IS NOT NULL
)
SELECT id, user_id, event_type, amount, ts, CASE WHEN et IS NOT NULL THEN try_cast(substr(ts, 1, 10) AS DATE) END AS event_date
FROM kept
""".format(iso=_ISO)

DAILY_REVENUE_ROLLUP_SQL = f"""
WITH silver AS ({_SILVER})
SELECT CASE grouping(event_date, event_type) WHEN 0 THEN 'date_type' WHEN 1 THEN 'date' WHEN 2 THEN 'type'
            ELSE 'all' END AS level,
       event_date, event_type, count(*) AS events, CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS amount,
       count(DISTINCT user_id) AS users
FROM silver GROUP BY GROUPING SETS ((event_date, event_type), (event_date), (event_type), ())
"""

ROLLING_REVENUE_7D_SQL = f"""
WITH silver AS ({_SILVER}), dates AS (SELECT DISTINCT event_date FROM silver WHERE event_date IS NOT NULL),
p AS (SELECT user_id, event_date, amount FROM silver WHERE event_type = 'purchase' AND event_date IS NOT NULL)
SELECT d.event_date,
       coalesce(CAST(sum(CAST(p.amount AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS revenue_7d,
       count(DISTINCT p.user_id) AS buyers_7d
FROM dates d LEFT JOIN p ON p.event_date BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date
GROUP BY d.event_date
"""

USER_SPEND_SUMMARY_SQL = f"""
WITH silver AS ({_SILVER})
SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS purchase_amount,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE event_type = 'refund'), 0) AS DOUBLE) AS refund_amount,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE event_type = 'purchase'), 0)
            + coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE event_type = 'refund'), 0) AS DOUBLE) AS net_amount,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM silver GROUP BY user_id
"""

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH silver AS ({_SILVER}), w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM silver WHERE event_type = 'purchase' AND event_date IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users,
       s.cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY ALL
"""
