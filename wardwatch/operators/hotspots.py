"""Density-based hotspots (DBSCAN) on great-circle distance, distributed.

1. Identical positions collapse to one weighted point (a position shared by
   k complaints counts k times), so repeated places never make pairs.
2. Points are bucketed on a 3-D grid over the unit sphere whose cell side is
   the chord of ``eps``; each point is joined with the 27 surrounding cells
   (an equi-join, no cartesian product) and pairs are kept when their
   haversine distance is at most ``eps``. This works at the poles and across
   the date line.
3. A point is core when the weights of its neighbours, itself included,
   reach ``min_samples``.
4. Clusters are connected components of core points.
5. Clusters are numbered 0, 1, ... by their earliest core point in
   ``(created_at, complaint_id)`` order; a border point takes the lowest
   cluster among its core neighbours; everything else is noise (-1).

Many graphs (one per parameter set) run through the same rounds at once,
keyed by a graph column, so a parameter sweep costs one set of iterations.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.geo import EARTH_RADIUS_KM, chord_for_arc, haversine_km, unit_vector
from wardwatch.functions.numeric import exact_mean, round_half_up
from wardwatch.functions.time import week_start
from wardwatch.operators.components import connected_components
from wardwatch.session import Materializer

DEFAULT_EPS_KM = 0.75
DEFAULT_MIN_SAMPLES = 8
# The parameter grid of the hotspot sweep.
SWEEP_EPS_KM = [0.25, 0.5, 0.75, 1.0]
SWEEP_MIN_SAMPLES = [5, 8, 20, 50]
# Coordinates are summed as decimals at this scale (about 0.1 mm) so that
# centroids do not depend on the order of summation.
CENTROID_DECIMAL = "decimal(38,9)"


def collapse_positions(points: DataFrame) -> DataFrame:
    """One row per distinct (latitude, longitude): weight and earliest point as ``first``."""
    return points.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("weight"),
        F.min(F.struct(F.unix_micros("created_at").alias("us"), F.col("complaint_id").alias("id"))).alias("first"))


def neighbour_pairs(positions: DataFrame, eps_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """All ordered pairs of positions within ``eps_km`` (each position pairs with itself).

    Output: ``a, b`` (position ids), ``w_b`` (weight of b) and ``d_km``.
    """
    side = chord_for_arc(eps_km, radius_km) * (1 + 1e-9)
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    cells = positions.select(
        F.col("first.id").alias("pid"), "latitude", "longitude", "weight",
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                        for i, j, k in itertools.product((-1, 0, 1), repeat=3)])
    probes = cells.select(F.col("pid").alias("a"), F.col("latitude").alias("lat_a"),
                          F.col("longitude").alias("lon_a"), F.explode(offsets).alias("o"),
                          "cx", "cy", "cz").select(
        "a", "lat_a", "lon_a", (F.col("cx") + F.col("o.i")).alias("cx"),
        (F.col("cy") + F.col("o.j")).alias("cy"), (F.col("cz") + F.col("o.k")).alias("cz"))
    targets = cells.select(F.col("pid").alias("b"), F.col("latitude").alias("lat_b"),
                           F.col("longitude").alias("lon_b"), F.col("weight").alias("w_b"), "cx", "cy", "cz")
    pairs = probes.join(targets, ["cx", "cy", "cz"])
    d = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius_km)
    return pairs.select("a", "b", "w_b", d.alias("d_km")).where(F.col("d_km") <= F.lit(eps_km))


def label_positions(positions: DataFrame, pairs: DataFrame, params: DataFrame) -> DataFrame:
    """Cluster number of every position for every parameter set.

    ``pairs``: ``a, b, w_b, d_km`` within the largest radius; ``params``:
    ``graph, eps_km, min_samples``. Returns ``graph, pid, cluster``.
    """
    p = pairs.crossJoin(F.broadcast(params)).where(F.col("d_km") <= F.col("eps_km"))
    density = p.groupBy("graph", "a").agg(F.sum("w_b").alias("_nw"))
    core = (density.join(F.broadcast(params), "graph").where(F.col("_nw") >= F.col("min_samples"))
            .select("graph", F.col("a").alias("pid")))
    firsts = positions.select(F.col("first.id").alias("pid"), "first")
    core = core.join(firsts, "pid")
    core_ids = core.select("graph", F.col("pid").alias("b"), F.lit(True).alias("_b_core"))
    core_a = core.select("graph", F.col("pid").alias("a"))
    links = p.select("graph", "a", "b").join(core_ids, ["graph", "b"])
    edges = links.join(core_a, ["graph", "a"]).where(F.col("a") != F.col("b")) \
        .select("graph", F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = core.select("graph", F.col("pid").alias("node"),
                        F.struct(F.col("first.us").alias("us"), F.col("first.id").alias("id")).alias("label"))
    comps = connected_components(nodes, edges, ["graph"])
    numbers = (comps.select("graph", "label").distinct()
               .withColumn("cluster", (F.dense_rank().over(Window.partitionBy("graph").orderBy("label")) - 1)
                           .cast("int")))
    core_clusters = comps.join(numbers, ["graph", "label"]).select("graph", F.col("node").alias("pid"), "cluster")
    border = (links.join(core_clusters.select("graph", F.col("pid").alias("b"), "cluster"), ["graph", "b"])
              .join(core_clusters.select("graph", F.col("pid").alias("a"), F.lit(True).alias("_a_core")),
                    ["graph", "a"], "left")
              .where(F.col("_a_core").isNull())
              .groupBy("graph", F.col("a").alias("pid")).agg(F.min("cluster").alias("cluster")))
    return core_clusters.unionByName(border)


def cluster_positions(points: DataFrame, params: DataFrame) -> DataFrame:
    """``graph, latitude, longitude, weight, cluster`` of every position for each parameter set."""
    store = Materializer(points.sparkSession, "hotspots")
    positions = store.save(collapse_positions(points.where("latitude IS NOT NULL AND longitude IS NOT NULL")), "positions")
    max_eps = params.agg(F.max("eps_km")).first()[0]
    labelled = label_positions(positions, store.save(neighbour_pairs(positions, max_eps), "pairs"), params)
    pos = positions.select("latitude", "longitude", "weight", F.col("first.id").alias("pid"))
    return pos.crossJoin(F.broadcast(params.select("graph"))).join(labelled, ["graph", "pid"], "left").select(
        "graph", "latitude", "longitude", "weight", F.coalesce("cluster", F.lit(-1)).alias("cluster"))


def parameter_table(spark, grid: list[tuple[float, int]]) -> DataFrame:
    return spark.createDataFrame([(i, float(e), int(m)) for i, (e, m) in enumerate(grid)],
                                 "graph int, eps_km double, min_samples int")


def validate_parameters(eps_km: float, min_samples: int) -> None:
    if not eps_km > 0:
        raise ValueError("eps_km must be above 0")
    if min_samples < 2:
        raise ValueError("min_samples must be at least 2")


def detect_hotspots(points: DataFrame, eps_km: float = DEFAULT_EPS_KM,
                    min_samples: int = DEFAULT_MIN_SAMPLES) -> DataFrame:
    """Each point labelled with its cluster, -1 for noise."""
    validate_parameters(eps_km, min_samples)
    params = parameter_table(points.sparkSession, [(eps_km, min_samples)])
    return points.join(cluster_positions(points, params).drop("graph", "weight"), ["latitude", "longitude"])


def hotspot_summary(labelled: DataFrame) -> DataFrame:
    """Per cluster (noise excluded): size and centroid, largest first."""
    return (labelled.where(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("complaint_count"),
        exact_mean(F.col("latitude").cast(CENTROID_DECIMAL)).alias("centroid_lat"),
        exact_mean(F.col("longitude").cast(CENTROID_DECIMAL)).alias("centroid_long"))
        .orderBy(F.desc("complaint_count"), "cluster"))


def hotspot_report(labelled: DataFrame, eps_km: float, min_samples: int) -> DataFrame:
    """Cluster rows with the parameters, cluster count and noise count on each (one row if none)."""
    counts = labelled.agg(F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("hotspot_count"),
                          F.count_if(F.col("cluster") == -1).alias("noise_points"))
    summary = hotspot_summary(labelled)
    head = counts.select(F.lit(float(eps_km)).alias("eps_km"), F.lit(int(min_samples)).alias("min_samples"),
                         "hotspot_count", "noise_points")
    return head.join(summary, how="left").select(
        "eps_km", "min_samples", "hotspot_count", "noise_points", "cluster", "complaint_count",
        "centroid_lat", "centroid_long")


def emerging_hotspots(labelled: DataFrame) -> DataFrame:
    """Weekly counts per cluster with the previous week's count and week-over-week growth."""
    weekly = (labelled.where(F.col("cluster") >= 0)
              .groupBy("cluster", week_start(F.col("created_at")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("complaint_count")))
    prev = weekly.select("cluster", F.date_add("week_start", 7).alias("week_start"),
                         F.col("complaint_count").alias("_prev"))
    t = weekly.join(prev, ["cluster", "week_start"], "left")
    p = F.coalesce("_prev", F.lit(0)).cast("long")
    return t.select("cluster", "week_start", "complaint_count", p.alias("prev_week_count"),
                    round_half_up(F.try_divide(F.lit(100.0) * (F.col("complaint_count") - p).cast("double"),
                                               F.when(p != 0, p.cast("double"))), 1).alias("growth_pct"))


def hotspot_sweep(points: DataFrame, eps_values=SWEEP_EPS_KM, min_samples_values=SWEEP_MIN_SAMPLES) -> DataFrame:
    """Cluster count, noise count and largest cluster for every parameter pair of the grid."""
    grid = [(e, m) for e in eps_values for m in min_samples_values]
    for e, m in grid:
        validate_parameters(e, m)
    params = parameter_table(points.sparkSession, grid)
    sizes = Materializer(points.sparkSession, "hotspot-sizes").save(
        cluster_positions(points, params).groupBy("graph", "cluster").agg(F.sum("weight").alias("n")), "sizes")
    noise = sizes.where("cluster = -1").select("graph", F.col("n").alias("noise_points"))
    sizes = sizes.where("cluster >= 0")
    per_graph = sizes.groupBy("graph").agg(F.count(F.lit(1)).alias("hotspot_count"), F.max("n").alias("largest"))
    return (params.join(per_graph, "graph", "left").join(noise, "graph", "left")
            .select("eps_km", "min_samples", F.coalesce("hotspot_count", F.lit(0)).cast("long").alias("hotspot_count"),
                    F.coalesce("noise_points", F.lit(0)).cast("long").alias("noise_points"),
                    F.coalesce("largest", F.lit(0)).cast("long").alias("largest_cluster")))


def hotspot_labels_sql(points_sql: str, eps_km: float = DEFAULT_EPS_KM,
                       min_samples: int = DEFAULT_MIN_SAMPLES) -> str:
    """Reference SQL (DuckDB): DBSCAN by brute-force pairs and recursive reachability.

    ``points_sql`` yields complaint_id, latitude, longitude, ward, category,
    severity and created_at. Written independently of the grid and pointer
    jumping above.
    """
    hav = ("2 * 6371.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + "
           "cos(radians(a.latitude)) * cos(radians(b.latitude)) * "
           "pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))")
    return f"""
WITH RECURSIVE
pts AS (SELECT * FROM ({points_sql}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pos AS (SELECT latitude, longitude, complaint_id AS pid, epoch_us(created_at) AS t0, w FROM (
          SELECT p.*, row_number() OVER (PARTITION BY latitude, longitude ORDER BY created_at, complaint_id) AS rn,
                 count(*) OVER (PARTITION BY latitude, longitude) AS w FROM pts p) WHERE rn = 1),
pairs AS (SELECT a.pid AS a, b.pid AS b, b.w AS wb FROM pos a JOIN pos b ON {hav} <= {float(eps_km)}),
core AS (SELECT a AS pid FROM pairs GROUP BY a HAVING sum(wb) >= {int(min_samples)}),
edges AS (SELECT a, b FROM pairs WHERE a IN (SELECT pid FROM core) AND b IN (SELECT pid FROM core)),
reach(src, dst) AS (SELECT pid, pid FROM core UNION SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a),
lab AS (SELECT r.src AS pid, min((p.t0, p.pid)) AS label FROM reach r JOIN pos p ON p.pid = r.dst GROUP BY r.src),
num AS (SELECT pid, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS cluster FROM lab),
border AS (SELECT p.a AS pid, min(n.cluster) AS cluster FROM pairs p JOIN num n ON n.pid = p.b
           WHERE p.a NOT IN (SELECT pid FROM core) GROUP BY p.a),
poslab AS (SELECT pos.latitude, pos.longitude, coalesce(num.cluster, border.cluster, -1) AS cluster
           FROM pos LEFT JOIN num USING (pid) LEFT JOIN border USING (pid))
SELECT pts.complaint_id, pts.latitude, pts.longitude, pts.ward, pts.category, pts.severity, poslab.cluster
FROM pts JOIN poslab USING (latitude, longitude)"""


def hotspot_summary_sql(labels_sql: str) -> str:
    return f"""
SELECT cluster, count(*) AS complaint_count,
       sum(CAST(latitude AS DECIMAL(38,9)))::DOUBLE / count(*)::DOUBLE AS centroid_lat,
       sum(CAST(longitude AS DECIMAL(38,9)))::DOUBLE / count(*)::DOUBLE AS centroid_long
FROM ({labels_sql}) WHERE cluster >= 0 GROUP BY cluster ORDER BY complaint_count DESC, cluster"""


def hotspot_report_sql(labels_sql: str, eps_km: float = DEFAULT_EPS_KM,
                       min_samples: int = DEFAULT_MIN_SAMPLES) -> str:
    return f"""
WITH l AS ({labels_sql}),
c AS (SELECT count(DISTINCT cluster) FILTER (WHERE cluster >= 0) AS hotspot_count,
             count(*) FILTER (WHERE cluster = -1) AS noise_points FROM l)
SELECT {float(eps_km)}::DOUBLE AS eps_km, CAST({int(min_samples)} AS INTEGER) AS min_samples, c.hotspot_count,
       c.noise_points, s.cluster, s.complaint_count, s.centroid_lat, s.centroid_long
FROM c LEFT JOIN ({hotspot_summary_sql('SELECT * FROM l')}) s ON true"""


def emerging_hotspots_sql(points_sql: str) -> str:
    return f"""
WITH l AS (SELECT h.cluster, p.created_at FROM ({hotspot_labels_sql(points_sql)}) h
           JOIN ({points_sql}) p USING (complaint_id) WHERE h.cluster >= 0),
w AS (SELECT cluster, CAST(date_trunc('week', make_timestamp(epoch_us(created_at))) AS DATE) AS week_start,
             count(*) AS complaint_count FROM l GROUP BY 1, 2)
SELECT w.cluster, w.week_start, w.complaint_count, coalesce(p.complaint_count, 0) AS prev_week_count,
       round(CAST(100.0::DOUBLE * (w.complaint_count - p.complaint_count) / p.complaint_count AS DECIMAL(28,10)), 1)::DOUBLE
         AS growth_pct
FROM w LEFT JOIN w p ON p.cluster = w.cluster AND p.week_start = w.week_start - INTERVAL 7 DAY"""
