"""Exported workspace inventory documents as typed tables.

``inventory_exports`` holds one JSON document per (workspace, kind, export
time). Kinds are ``policies``, ``clusters``, ``secret_scopes`` and
``workspace_conf``. For each workspace and kind only the latest export
counts; it is *usable* when it parses as a JSON object, otherwise it is a
load error that the audit reports instead of failing. An absent or null list
key means an empty list.

Documents are parsed with ``from_json`` into declared schemas: the parser
streams, so one large document (a busy workspace lists many clusters) never
needs to fit a VARIANT, and a field of the wrong type becomes NULL without
discarding its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("policies", "clusters", "secret_scopes", "workspace_conf")

CLUSTER_ELEMENT = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("cluster_source", T.StringType()),
    T.StructField("spark_version", T.StringType()),
    T.StructField("node_type_id", T.StringType()),
    T.StructField("driver_node_type_id", T.StringType()),
    T.StructField("num_workers", T.IntegerType()),
    T.StructField("autoscale", T.StructType([
        T.StructField("min_workers", T.IntegerType()),
        T.StructField("max_workers", T.IntegerType()),
    ])),
    T.StructField("autotermination_minutes", T.IntegerType()),
    T.StructField("custom_tags", T.MapType(T.StringType(), T.StringType())),
])

POLICY_ELEMENT = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("definition", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at_timestamp", T.LongType()),
])

SCOPE_ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("backend_type", T.StringType()),
])

CLUSTER_COLUMNS = ["workspace_id", "position", "cluster_id", "cluster_name", "state", "cluster_source",
                   "spark_version", "node_type_id", "driver_node_type_id", "num_workers", "autoscale_min",
                   "autoscale_max", "autotermination_minutes", "custom_tags"]
POLICY_COLUMNS = ["workspace_id", "position", "policy_id", "name", "definition", "description",
                  "created_at_timestamp"]


def snapshot(exports: DataFrame, which: str = "latest") -> DataFrame:
    """One document per (workspace_id, kind): the latest export, or the one before it.

    ``which='previous'`` takes the latest export strictly older than the
    latest, keeping the latest where there is none. Exact repeated export
    rows count once. The latest document is a ``max_by`` aggregation, so each
    task forwards at most one body per key to the shuffle.
    """
    keys = ["workspace_id", "kind"]
    if which == "latest":
        return (exports.groupBy(*keys)
                .agg(F.max_by(F.struct("exported_at", "body"), "exported_at").alias("_doc"))
                .select(*keys, "_doc.exported_at", "_doc.body"))
    if which != "previous":
        raise ValueError(f"unknown snapshot {which!r}")
    times = exports.select(*keys, "exported_at")
    latest = times.groupBy(*keys).agg(F.max("exported_at").alias("_latest"))
    before = (times.join(latest, keys).filter(F.col("exported_at") < F.col("_latest"))
              .groupBy(*keys).agg(F.max("exported_at").alias("_before")))
    chosen = (latest.join(before, keys, "left")
              .select(*keys, F.coalesce("_before", "_latest").alias("exported_at")))
    return (exports.join(chosen, keys + ["exported_at"], "left_semi")
            .groupBy(*keys, "exported_at").agg(F.first("body").alias("body")))


def documents(exports: DataFrame, which: str = "latest") -> DataFrame:
    """Chosen documents with ``top`` (top-level keys to raw JSON text) and ``usable``.

    The parser stops after one value, so the text is read as the first of two list
    items; text behind the document then breaks the list.
    """
    docs = snapshot(exports, which)
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(",{}]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    top = F.when(F.size(listed) == 2, listed[0])
    return docs.withColumn("top", top).withColumn("usable", F.col("top").isNotNull())


def load_errors(docs: DataFrame) -> DataFrame:
    """Documents whose chosen export is not a JSON object."""
    return docs.filter(~F.col("usable")).select("workspace_id", "kind", "exported_at")


def _elements(docs: DataFrame, kind: str, list_key: str, element: T.StructType) -> DataFrame:
    usable = docs.filter((F.col("kind") == kind) & F.col("usable"))
    items = F.from_json(F.col("top").getItem(list_key), T.ArrayType(element))
    return usable.select("workspace_id", F.posexplode(items).alias("position", "e"))


def clusters(docs: DataFrame) -> DataFrame:
    """One typed row per cluster of each usable clusters document, with its list position."""
    return _elements(docs, "clusters", "clusters", CLUSTER_ELEMENT).select(
        "workspace_id", F.col("position").cast("int").alias("position"),
        "e.cluster_id", "e.cluster_name", "e.state", "e.cluster_source", "e.spark_version",
        "e.node_type_id", "e.driver_node_type_id", "e.num_workers",
        F.col("e.autoscale.min_workers").alias("autoscale_min"),
        F.col("e.autoscale.max_workers").alias("autoscale_max"),
        "e.autotermination_minutes", "e.custom_tags",
    )


def policies(docs: DataFrame) -> DataFrame:
    """One row per policy of each usable policies document, definition kept as text."""
    return _elements(docs, "policies", "policies", POLICY_ELEMENT).select(
        "workspace_id", F.col("position").cast("int").alias("position"),
        "e.policy_id", "e.name", "e.definition", "e.description", "e.created_at_timestamp",
    )


def secret_scopes(docs: DataFrame) -> DataFrame:
    return _elements(docs, "secret_scopes", "scopes", SCOPE_ELEMENT).select(
        "workspace_id", F.col("position").cast("int").alias("position"), "e.name", "e.backend_type")


def settings_counts(docs: DataFrame) -> DataFrame:
    """Number of settings in each usable workspace_conf document (NULL values count)."""
    return (docs.filter((F.col("kind") == "workspace_conf") & F.col("usable"))
            .select("workspace_id", F.size("top").cast("long").alias("config_count")))


def document_status(docs: DataFrame) -> DataFrame:
    """Per workspace, for each kind: 'ok', 'unusable' or NULL when there is no document."""
    status = F.when(F.col("usable"), F.lit("ok")).otherwise(F.lit("unusable"))
    return (docs.groupBy("workspace_id")
            .pivot("kind", list(KINDS))
            .agg(F.first(status))
            .withColumnsRenamed({k: f"{k}_doc" for k in KINDS}))


def freshness(workspaces: DataFrame, exports: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Per workspace and kind: the latest export, how far it trails the fleet's newest export of that kind,
    and whether it is 'fresh', 'stale' (more than ``max_lag_hours`` behind) or 'missing'."""
    latest = exports.groupBy("workspace_id", "kind").agg(F.max("exported_at").alias("exported_at"))
    newest = latest.groupBy("kind").agg(F.max("exported_at").alias("_newest"))
    grid = workspaces.select("workspace_id", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    lag = (F.unix_micros("_newest") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    return (grid.join(latest, ["workspace_id", "kind"], "left").join(newest, "kind", "left")
            .select("workspace_id", "kind", "exported_at", lag.alias("lag_hours"),
                    F.when(F.col("exported_at").isNull(), "missing")
                    .when(lag > max_lag_hours, "stale").otherwise("fresh").alias("status")))


# Inventory freshness per workspace and kind (24 hours allowed).
INVENTORY_FRESHNESS_SQL = """
WITH latest AS (SELECT workspace_id, kind, max(exported_at) AS exported_at FROM inventory_exports GROUP BY ALL),
newest AS (SELECT kind, max(exported_at) AS n FROM latest GROUP BY ALL),
grid AS (SELECT w.workspace_id, k.kind FROM workspaces w,
         (VALUES ('policies'), ('clusters'), ('secret_scopes'), ('workspace_conf')) k(kind))
SELECT g.workspace_id, g.kind, l.exported_at, (epoch_us(n.n) - epoch_us(l.exported_at)) / 3600000000.0 AS lag_hours,
       CASE WHEN l.exported_at IS NULL THEN 'missing'
            WHEN (epoch_us(n.n) - epoch_us(l.exported_at)) / 3600000000.0 > 24 THEN 'stale' ELSE 'fresh' END AS status
FROM grid g LEFT JOIN latest l USING (workspace_id, kind) LEFT JOIN newest n USING (kind)
"""

# DuckDB statements of the inventory tables: latest document per workspace and kind, usable when a JSON object.
_LATEST_DOCUMENTS_SQL = """
WITH docs AS (
  SELECT workspace_id, kind, max(exported_at) AS exported_at, arg_max(body, exported_at) AS body
  FROM inventory_exports GROUP BY ALL
), usable AS (
  SELECT * FROM docs WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
)
"""

INVENTORY_LOAD_ERRORS_SQL = _LATEST_DOCUMENTS_SQL + """
SELECT workspace_id, kind, exported_at FROM docs
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
"""

INVENTORY_CLUSTERS_SQL = _LATEST_DOCUMENTS_SQL + """
, lists AS (
  SELECT workspace_id, from_json(json_extract(body, '$.clusters'),
    '[{"cluster_id":"VARCHAR","cluster_name":"VARCHAR","state":"VARCHAR","cluster_source":"VARCHAR",
       "spark_version":"VARCHAR","node_type_id":"VARCHAR","driver_node_type_id":"VARCHAR","num_workers":"INTEGER",
       "autoscale":{"min_workers":"INTEGER","max_workers":"INTEGER"},"autotermination_minutes":"INTEGER",
       "custom_tags":"MAP(VARCHAR, VARCHAR)"}]') AS arr
  FROM usable WHERE kind = 'clusters'
), e AS (SELECT workspace_id, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS c FROM lists)
SELECT workspace_id, CAST(position AS INTEGER) AS position, c.cluster_id, c.cluster_name, c.state, c.cluster_source,
       c.spark_version, c.node_type_id, c.driver_node_type_id, c.num_workers, c.autoscale.min_workers AS autoscale_min,
       c.autoscale.max_workers AS autoscale_max, c.autotermination_minutes, c.custom_tags
FROM e
"""

INVENTORY_POLICIES_SQL = _LATEST_DOCUMENTS_SQL + """
, lists AS (
  SELECT workspace_id, from_json(json_extract(body, '$.policies'),
    '[{"policy_id":"VARCHAR","name":"VARCHAR","definition":"VARCHAR","description":"VARCHAR",
       "created_at_timestamp":"BIGINT"}]') AS arr
  FROM usable WHERE kind = 'policies'
), e AS (SELECT workspace_id, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS p FROM lists)
SELECT workspace_id, CAST(position AS INTEGER) AS position, p.policy_id, p.name, p.definition, p.description,
       p.created_at_timestamp
FROM e
"""

IDLE_CLUSTER_RISK_SQL = f"""
WITH clusters AS ({INVENTORY_CLUSTERS_SQL})
SELECT workspace_id, position, cluster_id, autotermination_minutes,
       coalesce(autotermination_minutes, 0) = 0 AS never_terminates
FROM clusters
WHERE state = 'RUNNING' AND (autotermination_minutes IS NULL OR autotermination_minutes = 0
                             OR autotermination_minutes > 15)
"""
