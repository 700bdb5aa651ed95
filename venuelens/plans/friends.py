"""Friend graph analytics over the directed friend edge list.

The graph is kept as DataFrames of edges and per-vertex values.  Iterative
algorithms (components, PageRank, label propagation) run one join and one
aggregation per round and checkpoint their state to the shared checkpoint
folder, so lineage stays short and a lost executor only costs the current round.
Aggregations over a hub vertex combine map-side; no step collects a vertex's
neighbourhood into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import trim_spaces
from venuelens.functions.time import valid_date
from venuelens.plans.ingest import friend_edges
from venuelens.session import checkpoint_frame


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint_frame(df)


def directed_edges(members: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst): no self-loops, no 'None' or '' targets."""
    edges = friend_edges(members).select(F.col("user_id").alias("src"),
                                         F.col("friends").alias("dst"))
    return edges.where(F.col("src").isNotNull() & ~F.col("dst").isin("None", "")
                       & (F.col("src") != F.col("dst"))).distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (a, b) with a < b."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
                        ).distinct()


def member_ids(members: DataFrame) -> DataFrame:
    return members.select(trim_spaces("user_id").alias("id")).where(
        F.col("id").isNotNull()).distinct()


def friend_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree, in-degree and mutual friendships per vertex of the edge list."""
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = edges.join(reverse, ["src", "dst"], "left_semi")
    tagged = (edges.select(F.col("src").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                           F.lit(0).alias("m"))
              .unionByName(edges.select(F.col("dst").alias("user_id"), F.lit(0).alias("o"),
                                        F.lit(1).alias("i"), F.lit(0).alias("m")))
              .unionByName(mutual.select(F.col("src").alias("user_id"), F.lit(0).alias("o"),
                                         F.lit(0).alias("i"), F.lit(1).alias("m"))))
    return tagged.groupBy("user_id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"),
        F.sum("m").cast("long").alias("mutual"))


def mutual_friend_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs listed in both directions, as user_a < user_b."""
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.join(reverse, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))


def dangling_friend_refs(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Edges whose target is not a known member id."""
    known = member_ids(members).select(F.col("id").alias("dst"))
    return edges.join(known, "dst", "left_anti").select(
        F.col("src").alias("user_id"), F.col("dst").alias("missing_friend"))


def friend_profiles(edges: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Each edge to a known member with the friend's fans, review count and mean stars."""
    profiles = clean_users.select(F.col("user_id").alias("dst"), "fans", "review_count",
                                  "average_stars").dropDuplicates(["dst"])
    return edges.join(profiles, "dst").select(
        F.col("src").alias("user_id"), F.col("dst").alias("friend_id"), "fans", "review_count",
        "average_stars")


def friend_led_reviews(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """Members' first days at businesses where a friend had been before.

    ``edges`` (src, dst) lead from a member to each friend; ``reviews`` has user_id,
    business_id and date.  Returns (user_id, business_id, first_day, friends_before,
    days_after), the last counted from the earliest friend's first day.

    Common businesses of two friends are looked up from the one who reviewed fewer, so a
    friendship with a very active member costs no more than the other's reviews.
    """
    first = reviews.select("user_id", "business_id", valid_date("date").alias("day")).dropna(
        ).groupBy("user_id", "business_id").agg(F.min("day").alias("day"))
    first = _checkpoint(first)
    active = first.groupBy("user_id").agg(F.count("*").alias("n"))
    sized = edges.join(active.select(F.col("user_id").alias("src"), F.col("n").alias("n_src")), "src"
                       ).join(active.select(F.col("user_id").alias("dst"), F.col("n").alias("n_dst")),
                              "dst")
    from_src = F.col("n_src") <= F.col("n_dst")
    ends = sized.select(F.when(from_src, F.col("src")).otherwise(F.col("dst")).alias("user_id"),
                        F.when(from_src, F.col("dst")).otherwise(F.col("src")).alias("other"),
                        from_src.alias("from_src"))
    both = ends.join(first, "user_id").join(
        first.select(F.col("user_id").alias("other"), "business_id", F.col("day").alias("other_day")),
        ["other", "business_id"])
    own, friend = ("day", "other_day"), ("other_day", "day")
    led = both.select(
        "business_id", F.when(F.col("from_src"), F.col("user_id")).otherwise(F.col("other")).alias("user_id"),
        *[F.when(F.col("from_src"), F.col(a)).otherwise(F.col(b)).alias(name)
          for name, (a, b) in (("first_day", own), ("friend_day", friend))])
    return led.where(F.col("friend_day") < F.col("first_day")).groupBy(
        "user_id", "business_id", "first_day").agg(
        F.count("*").alias("friends_before"),
        F.datediff("first_day", F.min("friend_day")).alias("days_after"))


def graph_vertices(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Member ids plus every edge end."""
    return (member_ids(members)
            .unionByName(edges.select(F.col("src").alias("id")))
            .unionByName(edges.select(F.col("dst").alias("id")))
            .distinct())


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Directed (u, v) rows for every undirected pair (a, b)."""
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    adj = _both_ways(pairs)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return adj.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    adj = _both_ways(pairs).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(low, "u")
    out = linked.select(F.col("v").alias("x"), "m").unionByName(
        low.select(F.col("u").alias("x"), "m"))
    return out.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Component of each vertex: the smallest vertex id in its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) rewire the
    undirected edges until every component is a star around its smallest vertex,
    in O(log^2 n) rounds whatever the diameter.  Each round is one min-aggregation
    and one join, checkpointed; the loop ends when a round changes no edge.
    """
    pairs = _checkpoint(undirected_edges(edges))
    size = pairs.count()
    for _ in range(max_rounds):
        rewired = _checkpoint(_small_star(_large_star(pairs)))
        new_size = rewired.count()
        unchanged = new_size == size and rewired.exceptAll(pairs).limit(1).count() == 0
        pairs, size = rewired, new_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    centre = _both_ways(pairs).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("m"))
    labels = vertices.select("id").join(centre, "id", "left").select(
        "id", F.least("id", F.coalesce("m", "id")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("user_id"), "component",
                                                  "component_size")


def numbered_graph(vertices: DataFrame, edges: DataFrame,
                   order: tuple[str, ...] = ("id",)) -> tuple[DataFrame, DataFrame]:
    """(id, n) with a number for each vertex, and the ``edges`` as numbers (src, dst).

    Numbers grow with the ``order`` columns of ``vertices``.  They take a fraction of an id's space in every exchange of
    the rounds that follow.  ``vertices`` are distinct and include every edge end.
    """
    ids = _checkpoint(vertices.orderBy(*order).select(
        "id", F.monotonically_increasing_id().alias("n")))
    links = edges.join(ids.select(F.col("id").alias("src"), F.col("n").alias("n_src")), "src").join(
        ids.select(F.col("id").alias("dst"), F.col("n").alias("n_dst")), "dst")
    return ids, links.select(F.col("n_src").alias("src"), F.col("n_dst").alias("dst"))


def neighbour_lists(links: DataFrame, longest: int = 1000) -> DataFrame:
    """(u, degree, near) for numbered ``links`` (u, v): lists of the vertices that u leads to.

    A vertex of more than about ``longest`` neighbours has several lists.
    """
    degree = links.groupBy("u").agg(F.count("*").alias("degree"))
    part = F.pmod(F.xxhash64("v"), F.ceil(F.col("degree") / longest))
    return links.join(degree, "u").groupBy("u", "degree", part.alias("part")).agg(
        F.collect_list("v").alias("near")).drop("part")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    Each round is one join and one aggregation, checkpointed; one small aggregate of
    the new ranks gives both the largest change and the dangling mass for the next
    round.  Iteration stops when no rank moved by more than ``tol`` times the mean
    rank 1/N; ranks sum to 1.
    """
    ids, links = numbered_graph(vertices, edges)
    n = ids.count()
    if n == 0:
        return ids.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))
    lists = _checkpoint(neighbour_lists(links.toDF("u", "v")))
    has_out = lists.select(F.col("u").alias("n"), F.lit(True).alias("has_out")).distinct()
    ranks = _checkpoint(ids.join(has_out, "n", "left").select(
        "n", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = lists.join(ranks.select(F.col("n").alias("u"), "rank"), "u").select(
            F.explode("near").alias("n"), (F.col("rank") / F.col("degree")).alias("c")).groupBy("n").agg(
            F.sum("c").alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _checkpoint(ranks.join(contrib, "n", "left").select(
            "n", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks = new.select("n", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tol / n:
            break
    else:
        raise RuntimeError(f"ranks still move after {max_rounds} rounds")
    return ids.join(ranks, "n").select(F.col("id").alias("user_id"), "rank")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Vertices are numbered by (degree, id) and edges lead to the higher number, so every
    vertex has at most about sqrt(2m) out-neighbours, even a hub.  Along each edge the
    lower end sends its further out-neighbours as one list, and those that the upper end
    leads to as well close a triangle.  Each triangle is found once, at its lowest edge,
    and credited to all three corners.
    """
    und = _checkpoint(undirected_edges(edges))
    degree = und.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("deg"))
    ids, links = numbered_graph(degree, und.toDF("src", "dst"), order=("deg", "id"))
    near = _checkpoint(links.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).groupBy(
        "u").agg(F.sort_array(F.collect_list("v")).alias("near")))
    sent = near.select("u", "near", F.posexplode("near").alias("at", "v")).where(
        F.col("at") + 1 < F.size("near")).select(
        "u", "v", F.slice("near", F.col("at") + 2, F.size("near")).alias("further"))
    closed = sent.join(near.toDF("v", "far"), "v").select(
        "u", "v", F.array_intersect("further", "far").alias("third")).where(F.size("third") > 0)
    found = F.size("third").cast("long")
    corners = closed.select(F.inline(F.concat(
        F.array(F.struct(F.col("u").alias("n"), found.alias("c")), F.struct(F.col("v").alias("n"), found.alias("c"))),
        F.transform("third", lambda w: F.struct(w.alias("n"), F.lit(1).cast("long").alias("c"))))))
    counts = corners.groupBy("n").agg(F.sum("c").alias("triangles"))
    return ids.join(counts, "n", "left").select(
        F.col("id").alias("user_id"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def label_propagation(vertices: DataFrame, edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """Communities by label propagation over undirected edges, until no label changes.

    Every vertex starts with its own id and adopts the label most common among its
    neighbours and itself (ties: the label of more neighbours, then the smallest); isolated
    vertices keep theirs.  Each round a different half of the vertices may change, drawn by hash, so that neighbours
    do not swap labels for ever.
    """
    ids, links = numbered_graph(vertices, edges)
    lists = _checkpoint(neighbour_lists(_both_ways(undirected_edges(links))).drop("degree"))
    labels = ids.select("id", "n", F.col("n").alias("label"))
    # Votes are counted above the 32nd bit, those of neighbours also below it.
    own = 1 << 32
    for turn in range(max_rounds):
        seen = lists.join(labels.select(F.col("n").alias("u"), "label"), "u").select(
            F.explode("near").alias("n"), "label", F.lit(own + 1).alias("votes")).unionByName(
            labels.select("n", "label", F.lit(own).alias("votes")))
        best = seen.groupBy("n", "label").agg((-F.sum("votes")).alias("votes")).groupBy("n").agg(
            F.min(F.struct("votes", "label")).getField("label").alias("best"))
        wanted = _checkpoint(labels.join(best, "n"))
        if wanted.where(F.col("best") != F.col("label")).isEmpty():
            names = ids.select(F.col("n").alias("label"), F.col("id").alias("community"))
            return labels.join(names, "label").select(F.col("id").alias("user_id"), "community")
        may_change = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
        labels = wanted.select("id", "n", F.when(may_change, F.col("best")).otherwise(F.col("label"))
                               .alias("label"))
    raise RuntimeError(f"labels still change after {max_rounds} rounds")
