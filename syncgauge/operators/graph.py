"""Connected components and shortest paths over a DataFrame of edges (`tail`, `head`).

Each iteration runs a few joins and aggregations and saves the result as a table. Neighbours are
always aggregated with `min` rather than collected into lists, so even a node with a third of all
edges needs no special skew handling.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncgauge.storage.scratch import save_step, new_scratch_path

# Most searches converge within a few iterations. Longer ones add shortcut edges by pointer
# doubling, and 32 doublings are enough to cover any path.
_SHORTCUT_STEPS = range(9, 41)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge to another node, ignoring direction.

    The component id is one of its nodes. This uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): nodes with the same representative are merged and the edge count shrinks
    geometrically, so even a long chain converges in a logarithmic number of iterations.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = save_step(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "tail", representatives), "head", representatives
            )
        )

    components = edges.select(
        F.col("tail").alias("node"), F.col("head").alias("leader")
    ).limit(0)
    for representatives in reversed(contractions):
        components = _relabel_nodes(representatives, "leader", components)
    return components.select("node", F.col("leader").alias("component"))


def find_nearest_origins(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, hops, origin) for every node reachable from `sources` (node, origin).

    Edges are directed. `hops` is the shortest distance from any source, and `origin` is the
    smallest origin at that distance.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark, "search")

    def read_saved_steps(subdir: str, template_df: DataFrame) -> DataFrame:
        return spark.read.schema(template_df.schema).parquet(
            f"{scratch_path}/{subdir}", recursiveFileLookup=True
        )

    simple_edges = (
        edges.filter(F.col("tail") != F.col("head")).select("tail", "head").distinct()
    )
    links = save_step(
        simple_edges.withColumn("length", F.lit(1).cast("long")),
        f"{scratch_path}/links/0",
    )
    initial_path = F.struct(F.lit(0).cast("long").alias("hops"), "origin")
    frontier = save_step(
        _get_shortest_paths(sources.select("node", initial_path.alias("path"))),
        f"{scratch_path}/paths/0",
    )
    shortcuts = None
    for step in itertools.count(1):
        saved_paths = read_saved_steps("paths", frontier)
        if frontier.isEmpty():
            return save_step(_get_shortest_paths(saved_paths)).select(
                "node", "path.hops", "path.origin"
            )
        # Shortcuts of every length are retained as links, so paths found late converge just as fast.
        candidates = _extend_paths(frontier, read_saved_steps("links", links))
        if step in _SHORTCUT_STEPS:
            shortcuts = _double_shortcuts(
                _init_shortcuts(links) if shortcuts is None else shortcuts
            )
            shortcuts = save_step(shortcuts, f"{scratch_path}/links/{step}")
            candidates = candidates.unionByName(_extend_paths(saved_paths, shortcuts))
        # Write only the paths that improve on every known path to the same node.
        known_paths = saved_paths.toDF("known_node", "known_path")
        is_dominated = (F.col("known_node") == F.col("node")) & (
            F.col("known_path") <= F.col("path")
        )
        improved_paths = _get_shortest_paths(candidates).join(
            known_paths, is_dominated, "left_anti"
        )
        frontier = save_step(improved_paths, f"{scratch_path}/paths/{step}")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, ignoring direction."""
    endpoints = [
        F.least("tail", "head").alias("tail"),
        F.greatest("tail", "head").alias("head"),
    ]
    return save_step(
        edges.filter(F.col("tail") != F.col("head")).select(*endpoints).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative, in the `leader` column.

    A node's parent is the node with the smallest hash among itself and its neighbours. Its
    representative is its parent's parent.
    """
    endpoints = ["tail", "head"]
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in endpoints
    ]
    # Saving makes both join sides plain shuffles, so Spark can split a hub node's skewed partition.
    parents = save_step(
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*hashed_endpoints).alias("ballot"),
        )
        .groupBy("node")
        .agg(F.min("ballot")["node"].alias("leader"))
    )
    return _relabel_nodes(parents, "leader", parents)


def _relabel_nodes(
    df: DataFrame, col_name: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `col_name` with its representative, leaving unmatched nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(col_name), F.col("leader").alias("_next")
    )
    joined = df.join(lookup, col_name, "left")
    return joined.withColumn(col_name, F.coalesce("_next", col_name)).select(
        *df.columns
    )


def _extend_paths(paths: DataFrame, links: DataFrame) -> DataFrame:
    extended_path = F.struct(
        (F.col("path.hops") + F.col("length")).alias("hops"), "path.origin"
    )
    joined = paths.join(links, F.col("node") == F.col("tail"))
    return joined.select(F.col("head").alias("node"), extended_path.alias("path"))


def _get_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def _init_shortcuts(links: DataFrame) -> DataFrame:
    """Select one incoming link per node, from a predecessor that also has an incoming link.

    Doubling only these links bounds the number of shortcuts by the number of nodes. Shortcuts are
    real paths, so they can speed up convergence but never change the result. The predecessor with
    the lowest out-degree is preferred, so a hub next to a long chain cannot displace the chain's
    own links.
    """
    nodes_with_incoming = links.select(F.col("head").alias("tail")).distinct()
    out_degrees = save_step(
        links.groupBy("tail").count().join(nodes_with_incoming, "tail", "left_semi")
    )
    predecessor = F.min(F.struct("count", "tail"))["tail"].alias("tail")
    return save_step(
        links.join(out_degrees, "tail").groupBy("head", "length").agg(predecessor)
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    incoming = shortcuts.select(
        F.col("tail").alias("start"), F.col("head").alias("tail")
    )
    return shortcuts.join(incoming, "tail").select(
        F.col("start").alias("tail"), "head", (F.col("length") * 2).alias("length")
    )
