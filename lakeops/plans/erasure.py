"""Erasure of users from the stored layers of the raw event feed.

The layers lie below one base folder: ``bronze`` (every landed row) and the tables that
:mod:`lakeops.plans.incremental` keeps: silver by event id and gold by event date. Bronze and silver share their
buckets of ids, so what an erasure leaves of an id is found where the id's rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import medallion as M
from lakeops.plans import incremental
from lakeops.session import fresh_dir, path_exists, shared_dir
from lakeops.sources import keyed, tables
from lakeops.sources.keyed import BUCKET

ID_RANGE = 1_000_000
LOG = "request string, layer string, moment string, n bigint"


def land(spark: SparkSession, base: str, batch: DataFrame, id_range: int = ID_RANGE) -> None:
    """Append raw rows to bronze and bring silver and gold up to date."""
    rows = batch.withColumns({BUCKET: keyed.range_bucket("id", id_range), "_marker": F.lit(False)})
    rows.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(f"{base}/bronze")
    incremental.refresh_gold(spark, base, batch, id_range=id_range)


def read_bronze(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/bronze").filter("not _marker").drop(BUCKET, "_marker")


def log_sizes(spark: SparkSession, base: str, request: str, moment: str) -> None:
    """Note the rows of each layer for a request, unless a stopped run of it did already."""
    path = f"{base}/erasures"
    noted = path_exists(spark, path) and spark.read.schema(LOG).parquet(path).filter(
        (F.col("request") == request) & (F.col("moment") == moment)).limit(1).count()
    if not noted:
        layers = {"bronze": read_bronze(spark, base), "silver": incremental.published_silver(spark, f"{base}/silver_state"),
                  "gold": incremental.read_gold(spark, base)}
        spark.createDataFrame([(request, name, moment, df.count()) for name, df in layers.items()], LOG).coalesce(1) \
            .write.mode("append").parquet(path)


def erased_rows(spark: SparkSession, base: str) -> DataFrame:
    """request, layer and ``rows_lost`` of every finished erasure."""
    sizes = spark.read.schema(LOG).parquet(f"{base}/erasures").groupBy("request", "layer").pivot("moment", ["before", "after"]).agg(F.first("n"))
    return sizes.filter("after is not null").select("request", "layer", (F.col("before") - F.col("after")).alias("rows_lost"))


def erase_users(spark: SparkSession, base: str, users: DataFrame, request: str) -> None:
    """Remove the events of ``users`` (user_id, matched exactly; a list that fits into each task) from bronze, silver and gold.

    Where an id's latest version goes, the latest one left takes its place. Only buckets with erased rows and event
    dates of their ids are rewritten. Bronze comes last: until it is done, a stopped erasure that is run again, under
    the same ``request``, finds the users and finishes the work. ``request`` also names the rows that the log
    counts; nothing may land between a stop and the repeat if the counts are to be right.
    """
    shared_dir(spark)
    log_sizes(spark, base, request, "before")
    bronze, state_path = spark.read.parquet(f"{base}/bronze"), f"{base}/silver_state"
    named = F.broadcast(users.select(F.col("user_id").alias("_user")).distinct())
    theirs = F.col("user_id") == F.col("_user")
    # One row for each bucket, kept aside because bronze is rewritten below.
    touched = bronze.join(named, theirs, "left_semi").select(F.col(BUCKET).alias("_hit")).distinct().checkpoint()
    if not touched.isEmpty():
        def of_touched(table: DataFrame) -> DataFrame:
            near = keyed.between(touched.withColumnRenamed("_hit", BUCKET), BUCKET)
            return table.filter(near).join(F.broadcast(touched), F.col(BUCKET) == F.col("_hit"), "left_semi")

        rows = of_touched(bronze).filter("not _marker")
        left, erased = rows.join(named, theirs, "left_anti"), rows.join(named, theirs, "left_semi")
        # Gold changes where their versions were the latest, and where one that is left takes the place.
        ids = erased.select(F.col("id").alias("_id"))
        heirs = M.derive_event_time(left).select("id", "event_date").join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
        incremental.note_change(spark, base, of_touched(spark.read.parquet(state_path)).join(named, theirs, "left_semi"), heirs)
        # Erased versions count as empty ones, which lose to any other, so that no bucket vanishes and is left as it was.
        raw = [f.name for f in tables.RAW_EVENTS_SCHEMA.fields]
        versions = rows.join(named, theirs, "left").select(BUCKET, *(
            F.col(c) if c == "id" else F.when(F.col("_user").isNull(), F.col(c)).alias(c) for c in raw))
        keyed.swap(M.derive_event_time(keyed.latest_in_buckets(versions, "id", M.version_order())), state_path)
        incremental.replace_dates(spark, base)
        markers = touched.select(F.col("_hit").alias(BUCKET), F.lit(True).alias("_marker")).coalesce(1)
        keyed.swap(left.unionByName(markers, allowMissingColumns=True), f"{base}/bronze")
    log_sizes(spark, base, request, "after")


def user_data_erasure(spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ("u1001",)) -> DataFrame:
    """Land the folder's raw feed, erase ``user_ids`` from all layers and return gold."""
    base = fresh_dir(spark, "erasure")
    land(spark, base, tables.raw_events(spark, data_dir))
    erase_users(spark, base, spark.createDataFrame([(u,) for u in user_ids], "user_id string"), request="first")
    return incremental.read_gold(spark, base)
