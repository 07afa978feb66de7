"""Route-graph algorithms as iterative DataFrame jobs.

The flights are read once per query, into a small table of directed routes with their flight
counts; nodes, edges and the busiest hub all derive from that table. Each iteration is a join of
the current per-airport values with the edges and an aggregation. Its result is written to the
session's shared work folder and read back, which cuts the lineage, survives lost executors, and
reports the one or two numbers the loop needs through an observation of that same write.
Every loop runs until its result no longer changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.workspace import fresh_dir


class Steps:
    """Writes each iteration to its own folder under one fresh work folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_dir(spark, label)
        self.n = 0

    def save(self, df: DataFrame, **metrics: F.Column) -> tuple[DataFrame, dict]:
        self.n += 1
        path = f"{self.root}/step-{self.n:04d}"
        obs = Observation(f"step{self.n}")
        if metrics:
            df = df.observe(obs, *[m.alias(k) for k, m in metrics.items()])
        df.write.mode("overwrite").parquet(path)
        values = obs.get if metrics else {}
        return self.spark.read.schema(df.schema).parquet(path), values

    def materialize(self, df: DataFrame) -> DataFrame:
        return self.save(df)[0]


def route_table(flights: DataFrame, steps: Steps) -> DataFrame:
    """(Origin, Dest, flights) with nulls and round trips kept, written once."""
    return steps.materialize(flights.groupBy("Origin", "Dest")
                             .agg(F.count(F.lit(1)).alias("flights")))


def route_edges(routes: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight): routes with both ends known and different; weight is
    the number of flight rows on the route."""
    return (routes.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
                          & (F.col("Origin") != F.col("Dest")))
            .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"),
                    F.col("flights").alias("weight")))


def route_nodes(routes: DataFrame) -> DataFrame:
    """Every non-null Origin or Dest text, once."""
    return (routes.select(F.explode(F.array("Origin", "Dest")).alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def component_labels(edges: DataFrame, steps: Steps) -> DataFrame:
    """(id, comp) for every id in the undirected ``edges`` (src, dst); comp is the smallest id
    of its component.

    Alternates two contractions: every node passes the smallest id it sees to its larger
    neighbours, then to its smaller ones. Paths halve each time, so the rounds grow with the
    logarithm of the longest path, and edges never outnumber those given. It ends when a round
    leaves the edges as they were: each node then points straight at its component's smallest id.
    """
    mark = {"n": F.count(F.lit(1)), "mark": F.bit_xor(F.xxhash64("src", "dst"))}
    pairs = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    now, seen = steps.save(pairs.distinct(), **mark)
    while True:
        both = now.unionByName(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("to"))
        now = (both.join(least, "src").filter(F.col("dst") > F.col("src"))
               .select(F.col("dst").alias("src"), F.col("to").alias("dst")).distinct())
        least = now.groupBy("src").agg(F.min("dst").alias("to"))
        now = (now.join(least, "src")
               .select(F.explode(F.array("src", "dst")).alias("src"), F.col("to").alias("dst"))
               .filter(F.col("src") != F.col("dst")).distinct())
        before = seen
        now, seen = steps.save(now, **mark)
        if seen == before:
            break
    ids = now.select(F.col("src").alias("id"), F.col("dst").alias("comp"))
    return ids.unionByName(now.select(F.col("dst").alias("id"), F.col("dst").alias("comp"))
                           .distinct())


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport's undirected component, named by its smallest airport code, and its size."""
    steps = Steps(flights.sparkSession, "components")
    routes = route_table(flights, steps)
    labels = component_labels(route_edges(routes), steps)
    found = (route_nodes(routes).join(labels, "id", "left")
             .select("id", F.coalesce("comp", "id").alias("comp")))
    sizes = found.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "comp").select(F.col("id").alias("airport"),
                                            F.col("comp").alias("component"),
                                            F.col("size").cast("bigint"))


def pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over the directed, flight-weighted route graph; scores sum to 1.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + dangling mass / N). The loop stops
    when the L1 change of one iteration is below ``tol``. Each iteration shrinks the change by
    the damping factor at least, so the iterations needed are known; a run that passes twice
    that number cannot converge and raises.
    """
    if not 0 < damping < 1 or tol <= 0:
        raise ValueError("damping must lie between 0 and 1, and tol above 0")
    spark = flights.sparkSession
    steps = Steps(spark, "pagerank")
    routes = route_table(flights, steps)
    edges = route_edges(routes)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = steps.materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w"))
                                        .alias("p")))
    nodes = route_nodes(routes)
    senders = links.select(F.col("src").alias("id")).distinct().withColumn("sends", F.lit(True))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "airport string, rank_score double")
    ranks, seen = steps.save(
        nodes.join(senders, "id", "left")
        .select("id", F.col("sends").isNotNull().alias("sends"),
                F.lit(1.0 / n_nodes).alias("r")),
        dangling=F.sum(F.when(~F.col("sends"), F.col("r")).otherwise(F.lit(0.0))))
    base = (1.0 - damping) / n_nodes
    allowed = 2 * math.ceil(math.log(min(tol, 1.0) / 2) / math.log(damping)) + 2
    for _ in range(allowed):
        uniform = base + damping * float(seen["dangling"] or 0.0) / n_nodes
        contrib = (ranks.join(links, ranks["id"] == links["src"])
                   .groupBy(links["dst"].alias("id"))
                   .agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        new = (ranks.join(contrib, "id", "left")
               .select("id", "sends", F.col("r").alias("old"),
                       (F.lit(uniform) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0)))
                       .alias("r")))
        new, seen = steps.save(
            new,
            dangling=F.sum(F.when(~F.col("sends"), F.col("r")).otherwise(F.lit(0.0))),
            change=F.sum(F.abs(F.col("r") - F.col("old"))))
        ranks = new.select("id", "sends", "r")
        if float(seen["change"]) < tol:
            return ranks.select(F.col("id").alias("airport"),
                                F.col("r").cast("double").alias("rank_score"))
    raise ArithmeticError(f"scores still change by {seen['change']} after {allowed} iterations; "
                          f"tol={tol} is below what double precision can reach")


def busiest_origin(routes: DataFrame) -> DataFrame:
    """One row: the origin with most flight rows, ties by code ascending."""
    return (routes.filter(F.col("Origin").isNotNull())
            .groupBy("Origin").agg(F.sum("flights").alias("n"))
            .orderBy(F.desc("n"), "Origin").limit(1).select(F.col("Origin").alias("id")))


def min_hops(flights: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Fewest directed legs from a source airport (default the busiest origin) to each reachable
    airport; breadth-first search, one frontier expansion per iteration until none is new."""
    steps = Steps(flights.sparkSession, "hops")
    routes = route_table(flights, steps)
    links = route_edges(routes).select("src", "dst")
    start = source if source is not None else busiest_origin(routes)
    visited, seen = steps.save(start.select("id", F.lit(0).alias("hops")),
                               added=F.count(F.lit(1)))
    frontier, k = visited, 0
    while seen["added"]:
        k += 1
        reached = (frontier.join(links, frontier["id"] == links["src"])
                   .select(links["dst"].alias("id")).distinct()
                   .join(visited.select("id"), "id", "left_anti"))
        frontier, seen = steps.save(reached.select("id", F.lit(k).alias("hops")),
                                    added=F.count(F.lit(1)))
        visited = steps.materialize(visited.unionByName(frontier))
    return visited.select(F.col("id").alias("airport"), F.col("hops").cast("int"))


# --- cross-check SQL (DuckDB) over the view ``flight_legs``: brute-force reachability ---

_EDGES_SQL = """
SELECT DISTINCT Origin AS a, Dest AS b FROM flight_legs
WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Origin <> Dest
"""

_NODES_SQL = """
SELECT Origin AS id FROM flight_legs WHERE Origin IS NOT NULL
UNION SELECT Dest FROM flight_legs WHERE Dest IS NOT NULL
"""

ROUTE_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({_EDGES_SQL}) UNION SELECT b, a FROM ({_EDGES_SQL})),
n AS ({_NODES_SQL}),
reach(src, id) AS (SELECT id, id FROM n UNION SELECT r.src, e.b FROM reach r JOIN e ON e.a = r.id)
SELECT src AS airport, min(id) AS component, count(*)::BIGINT AS size FROM reach GROUP BY src
"""

MIN_HOPS_FROM_BUSIEST_HUB_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
hub AS (SELECT Origin AS id FROM flight_legs WHERE Origin IS NOT NULL
        GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
bfs(id, hops) AS (SELECT id, 0 FROM hub
                  UNION SELECT e.b, min(bfs.hops) + 1 FROM bfs JOIN e ON e.a = bfs.id
                        WHERE bfs.hops < 64 GROUP BY e.b)
SELECT id AS airport, min(hops)::INTEGER AS hops FROM bfs GROUP BY id
"""
