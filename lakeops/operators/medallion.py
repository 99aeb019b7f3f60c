"""Bronze, silver and gold transformations of the raw event feed.

* bronze: every landed row, stamped with ingestion time and run id
* silver: one row per event id (latest received version), rows without an
  amount removed, event time parsed from the text timestamp
* gold:   per event date and type, event count, exact amount total and
  distinct users
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.rates import exact_sum, exact_total_sum
from lakeops.functions.timeparse import iso_instant, written_date

EVENT_COLUMNS = ["id", "user_id", "event_type", "amount", "ts"]
BRONZE_COLUMNS = EVENT_COLUMNS + ["ingested_at", "run_id"]
SILVER_COLUMNS = EVENT_COLUMNS + ["run_id", "event_ts", "event_date"]
GOLD_COLUMNS = ["event_date", "event_type", "event_count", "total_amount", "unique_users", "run_id"]

# The version of an event that wins: latest received, then smallest ts, then
# smallest amount, NULLs last. Every tie-break is explicit so reruns agree.
def version_order() -> list[Column]:
    return [F.col("received_at").desc_nulls_last(), F.col("ts").asc_nulls_last(),
            F.col("amount").asc_nulls_last(), F.col("user_id").asc_nulls_last(),
            F.col("event_type").asc_nulls_last()]


def stamp_lineage(df: DataFrame, run_id: str, now: Column | None = None) -> DataFrame:
    """Add ``ingested_at`` (the run's clock) and ``run_id``."""
    return df.withColumns({
        "ingested_at": now if now is not None else F.current_timestamp(),
        "run_id": F.lit(run_id),
    })


def latest_version(df: DataFrame, key: str | list[str] = "id", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``key`` (NULL keys form one group): the first by ``order``.

    ``row_number() == 1`` lets Catalyst insert a partial group limit before the
    shuffle, so even a key holding a large share of rows reaches the exchange
    as at most one row per input partition.
    """
    w = Window.partitionBy(key).orderBy(*(order or version_order()))
    return df.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version")


def drop_nulls(df: DataFrame, cols: list[str] | tuple[str, ...] = ("amount",)) -> DataFrame:
    """Drop rows with a NULL in ``cols``; zero, negative and NaN values stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def derive_event_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_ts`` (the instant in ``ts``) and ``event_date`` (the date written in it)."""
    return df.withColumn("event_ts", iso_instant(ts)).withColumn(
        "event_date", written_date(ts, F.col("event_ts")))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate by id, then drop rows without amount, then parse time.

    The order matters: an id whose winning version has no amount disappears
    rather than falling back to an older version.

    Rows are dealt by id before they are sorted: a partition of the shuffle has a bounded size, a part of a
    well compressed file can hold many times as many rows. Rows without an id are one group, reduced where they are.
    """
    known = latest_version(bronze.filter(F.col("id").isNotNull()).repartition("id"))
    deduped = known.unionByName(latest_version(bronze.filter(F.col("id").isNull())))
    return derive_event_time(drop_nulls(deduped))


def gold_from_silver(silver: DataFrame, run_id: str) -> DataFrame:
    """Per (event_date, event_type): count, exact amount total, distinct users."""
    return (
        silver.groupBy("event_date", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            exact_sum("amount").alias("total_amount"),
            F.countDistinct("user_id").alias("unique_users"),
        )
        .withColumn("run_id", F.lit(run_id))
    )


def daily_revenue(gold: DataFrame) -> DataFrame:
    """Re-sum gold per date and type (unique_users sums validly only at this grain)."""
    return (
        gold.groupBy("event_date", "event_type")
        .agg(
            F.sum("event_count").alias("total_events"),
            exact_total_sum("total_amount").alias("total_amount"),
            F.sum("unique_users").alias("unique_users"),
        )
        .orderBy(F.col("event_date").asc_nulls_first(), F.col("event_type").asc_nulls_first())
    )


def refund_ratio(gold: DataFrame) -> DataFrame:
    """Per event date: refund total (exact type 'refund'), net total and their ratio to 4 places."""
    refund = exact_total_sum(F.when(F.col("event_type") == "refund", F.col("total_amount")).otherwise(0.0))
    net = exact_total_sum("total_amount")
    return (
        gold.groupBy("event_date")
        .agg(refund.alias("refund_amount"), net.alias("net_amount"))
        .withColumn("refund_ratio", F.round(F.col("refund_amount") / F.nullif(F.col("net_amount"), F.lit(0.0)), 4))
        .orderBy(F.col("event_date").asc_nulls_first())
    )


# DuckDB statement of the silver layer over the raw feed, shared by the checks below.
SILVER_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY received_at DESC, ts ASC NULLS LAST, amount ASC NULLS LAST) AS rn
  FROM raw_events
), kept AS (
  SELECT id, user_id, event_type, amount, ts,
         CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END
                            AS TIMESTAMPTZ) END AS event_ts
  FROM ranked WHERE rn = 1 AND amount IS NOT NULL
)
SELECT id, user_id, event_type, amount, ts, event_ts,
       CASE WHEN event_ts IS NOT NULL THEN try_cast(substr(ts, 1, 10) AS DATE) END AS event_date
FROM kept
"""

# Gold daily table over silver.
GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT event_date, event_type, count(*) AS event_count,
       CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS total_amount,
       count(DISTINCT user_id) AS unique_users
FROM silver GROUP BY event_date, event_type
"""

# Daily revenue re-summed from gold.
DAILY_REVENUE_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT event_date, event_type, CAST(sum(event_count) AS BIGINT) AS total_events,
       CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) AS total_amount,
       CAST(sum(unique_users) AS BIGINT) AS unique_users
FROM gold GROUP BY event_date, event_type ORDER BY event_date NULLS FIRST, event_type NULLS FIRST
"""

# Refund ratio per event date from gold.
REFUND_RATIO_SQL = f"""
WITH gold AS ({GOLD_SQL}), daily AS (
  SELECT event_date,
         CAST(sum(CASE WHEN event_type = 'refund' THEN CAST(total_amount AS DECIMAL(18,6)) ELSE 0 END) AS DOUBLE) AS refund_amount,
         CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) AS net_amount
  FROM gold GROUP BY event_date
)
SELECT event_date, refund_amount, net_amount,
       round(refund_amount / nullif(net_amount, 0), 4) AS refund_ratio
FROM daily ORDER BY event_date NULLS FIRST
"""
