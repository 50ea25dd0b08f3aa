"""Topic graph per keyword session: nodes, weighted edges, degree cap and node attributes.

Nodes are a session's analysed videos plus both ends of every landed
(anchor, related) pair.  Edges link an anchor to each related video (weight
set to 1) and add 1 for every anchor two videos share.  Related lists are at
most k long, so the shared-anchor pairs per anchor are bounded (k·(k-1)/2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import clip
from creatorlens.functions.text import ngrams, title_tokens

NO_VALUE = "—"


def graph_nodes(rows: DataFrame, related: DataFrame, metadata: DataFrame) -> DataFrame:
    """Nodes with title, uploader and views from the session rows, else the metadata lookup, else defaults."""
    from_rows = rows.select(
        "query_id", "video_id",
        F.struct(F.col("title").alias("t"), F.col("uploader").alias("u"), F.col("views").alias("v")).alias("_row"),
    )
    ends = related.select(
        "query_id", F.explode(F.array("anchor", "related")).alias("video_id")
    ).withColumn("_row", F.lit(None).cast(from_rows.schema["_row"].dataType))
    ids = from_rows.unionByName(ends).groupBy("query_id", "video_id").agg(F.max("_row").alias("_row"))
    m = metadata.select(
        "video_id", F.struct(F.col("title").alias("t"), F.col("channel_title").alias("u"), F.col("views").alias("v")).alias("_meta")
    )
    joined = ids.join(m, "video_id", "left")
    src = F.when(F.col("_row").isNotNull(), "rows").when(F.col("_meta").isNotNull(), "metadata").otherwise("none")
    best = F.coalesce(F.col("_row"), F.col("_meta"))
    return joined.select(
        "query_id",
        "video_id",
        F.when(best.isNotNull(), best["t"]).otherwise(F.col("video_id")).alias("title"),
        F.when(best.isNotNull(), best["u"]).otherwise(F.lit(NO_VALUE)).alias("uploader"),
        F.when(best.isNotNull(), best["v"]).otherwise(F.lit(0)).cast("long").alias("views"),
        src.alias("source"),
    )


def nodes_missing_metadata(nodes: DataFrame) -> DataFrame:
    """Nodes not described by the session's rows, which need a metadata lookup."""
    return nodes.where(F.col("source") != "rows").select("query_id", "video_id")


def kept_node_sets(nodes: DataFrame, min_views: int = 0) -> DataFrame:
    """Per session, the set of nodes with at least ``min_views`` views.

    Sessions hold at most max_results + anchors·k nodes, so each set is bounded.
    """
    kept = nodes.where(F.coalesce(F.col("views"), F.lit(0)) >= min_views)
    return kept.groupBy("query_id").agg(F.collect_set("video_id").alias("kept"))


def topic_graph_edges(nodes: DataFrame, related: DataFrame, min_views: int = 0) -> tuple[DataFrame, DataFrame]:
    """(kept node sets per session, weighted undirected edges with src < dst).

    Per anchor, its related list (at most k entries) is restricted to kept nodes;
    anchor edges and shared-anchor pairs are generated from that list with array
    functions, then summed per pair.
    """
    sets = kept_node_sets(nodes, min_views)
    lists = related.groupBy("query_id", "anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "related"))).alias("_l")
    )
    joined = lists.join(sets, "query_id")
    members = F.transform(
        F.filter("_l", lambda x: F.array_contains("kept", x["related"]) & (x["related"] != F.col("anchor"))),
        lambda x: x["related"],
    )
    with_m = joined.select("query_id", "anchor", "kept", members.alias("_m"))

    def pair(a, b, anchor_flag: bool):
        return F.struct(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"), F.lit(anchor_flag).alias("is_anchor"))

    anchor_pairs = F.when(
        F.array_contains("kept", F.col("anchor")),
        F.transform("_m", lambda x: pair(F.col("anchor"), x, True)),
    ).otherwise(F.array().cast("array<struct<src:string,dst:string,is_anchor:boolean>>"))
    n = F.size("_m")
    shared_pairs = F.filter(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                lambda i: F.transform(
                    F.slice("_m", i + 1, F.greatest(n - i, F.lit(1))), lambda y: pair(F.element_at("_m", i), y, False)
                ),
            )
        ),
        lambda p: p["src"] != p["dst"],
    )
    shared_pairs = F.when(n >= 2, shared_pairs).otherwise(F.array().cast("array<struct<src:string,dst:string,is_anchor:boolean>>"))
    exploded = with_m.select("query_id", F.explode(F.concat(anchor_pairs, shared_pairs)).alias("p"))
    edges = exploded.groupBy("query_id", F.col("p.src").alias("src"), F.col("p.dst").alias("dst")).agg(
        (F.max(F.col("p.is_anchor").cast("long")) + F.sum((~F.col("p.is_anchor")).cast("long"))).alias("weight")
    )
    return sets, edges


def cap_graph_by_degree(sets: DataFrame, edges: DataFrame, max_nodes: int = 250, min_nodes: int = 5) -> DataFrame:
    """Degree per node (distinct neighbours), whether it survives the cap, and the too-small flag."""
    ends = edges.select(
        "query_id",
        F.explode(F.array(F.struct(F.col("src").alias("v"), F.col("dst").alias("nb")), F.struct(F.col("dst").alias("v"), F.col("src").alias("nb")))).alias("e"),
    )
    degree = ends.groupBy("query_id", F.col("e.v").alias("video_id")).agg(F.count_distinct("e.nb").alias("degree"))
    nodes = sets.select("query_id", F.explode("kept").alias("video_id")).join(degree, ["query_id", "video_id"], "left")
    nodes = nodes.withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
    order = Window.partitionBy("query_id").orderBy(F.col("degree").desc(), F.col("video_id").asc())
    flagged = nodes.withColumn("kept", F.row_number().over(order) <= max_nodes)
    kept_n = F.sum(F.col("kept").cast("int")).over(Window.partitionBy("query_id"))
    return flagged.select("query_id", "video_id", "degree", "kept", (kept_n < min_nodes).alias("too_small"))


def node_top_phrase(nodes: DataFrame, counts: DataFrame) -> DataFrame:
    """First title bigram of each node that occurs at least twice in its session's phrase counts."""
    grams = nodes.select("query_id", "video_id", F.posexplode(ngrams(title_tokens("title"), 2)).alias("_pos", "phrase"))
    recurring = counts.where(F.col("count") >= 2).select("query_id", "phrase")
    hits = grams.join(recurring, ["query_id", "phrase"], "left_semi")
    first = hits.groupBy("query_id", "video_id").agg(F.min_by("phrase", "_pos").alias("top_phrase"))
    return nodes.select("query_id", "video_id").join(first, ["query_id", "video_id"], "left").select(
        "query_id", "video_id", F.coalesce(F.col("top_phrase"), F.lit(NO_VALUE)).alias("top_phrase")
    )


def node_attributes(capped: DataFrame, nodes: DataFrame, top_phrase: DataFrame, color_by: str = "channel") -> DataFrame:
    """Colour group, its index in the session's sorted groups, and display size of each kept node."""
    kept = capped.where("kept").select("query_id", "video_id")
    rows = kept.join(nodes, ["query_id", "video_id"]).join(top_phrase, ["query_id", "video_id"], "left")
    group = {
        "channel": F.col("uploader"),
        "top_phrase": F.coalesce(F.col("top_phrase"), F.lit(NO_VALUE)),
        "none": F.lit(NO_VALUE),
    }[color_by]
    with_group = rows.withColumn("group", group)
    idx = F.dense_rank().over(Window.partitionBy("query_id").orderBy("group")) - 1
    size = clip(2.0 * F.log1p(F.col("views").cast("double")), 8.0, 35.0)
    return with_group.select("query_id", "video_id", "group", idx.cast("int").alias("group_index"), size.alias("size"))


def topic_graph(edges: DataFrame, capped: DataFrame) -> DataFrame:
    """Edges whose two ends survive the degree cap (at most max_nodes per session)."""
    kept = capped.where("kept").groupBy("query_id").agg(F.collect_set("video_id").alias("_k"))
    return (
        edges.join(kept, "query_id")
        .where(F.array_contains("_k", F.col("src")) & F.array_contains("_k", F.col("dst")))
        .select("query_id", "src", "dst", "weight")
    )


# Reference SQL (DuckDB, tables registered as views under their names) at the
# defaults: min_views 0, max_nodes 250, colour by channel.
def _graph_cte() -> str:
    from creatorlens.operators.keywords import ROWS_CTE
    from creatorlens.sources.landed import VIDEO_METADATA_SQL

    return "WITH " + ROWS_CTE + """,
meta AS (""" + VIDEO_METADATA_SQL + """),
ids AS (
    SELECT query_id, video_id FROM kw_rows
    UNION SELECT query_id, anchor FROM related
    UNION SELECT query_id, related FROM related
),
nodes AS (
    SELECT i.query_id, i.video_id,
           CASE WHEN r.video_id IS NOT NULL THEN r.title WHEN m.video_id IS NOT NULL THEN m.title ELSE i.video_id END AS title,
           CASE WHEN r.video_id IS NOT NULL THEN r.uploader WHEN m.video_id IS NOT NULL THEN m.channel_title ELSE '—' END
               AS uploader,
           CAST(CASE WHEN r.video_id IS NOT NULL THEN r.views WHEN m.video_id IS NOT NULL THEN m.views ELSE 0 END AS BIGINT)
               AS views,
           CASE WHEN r.video_id IS NOT NULL THEN 'rows' WHEN m.video_id IS NOT NULL THEN 'metadata' ELSE 'none' END AS source
    FROM ids i
    LEFT JOIN kw_rows r ON r.query_id = i.query_id AND r.video_id = i.video_id
    LEFT JOIN meta m ON m.video_id = i.video_id
),
members AS (
    SELECT r.query_id, r.anchor, r.rank, r.related FROM related r
    JOIN nodes n ON n.query_id = r.query_id AND n.video_id = r.related
    WHERE r.related <> r.anchor
),
anchor_edges AS (
    SELECT DISTINCT m.query_id, least(m.anchor, m.related) AS src, greatest(m.anchor, m.related) AS dst
    FROM members m JOIN nodes n ON n.query_id = m.query_id AND n.video_id = m.anchor
),
shared AS (
    SELECT a.query_id, least(a.related, b.related) AS src, greatest(a.related, b.related) AS dst
    FROM members a JOIN members b ON a.query_id = b.query_id AND a.anchor = b.anchor AND a.rank < b.rank
    WHERE a.related <> b.related
),
edges AS (
    SELECT query_id, src, dst, CAST(sum(w) AS BIGINT) AS weight
    FROM (SELECT *, 1 AS w FROM anchor_edges UNION ALL SELECT *, 1 AS w FROM shared)
    GROUP BY query_id, src, dst
),
ends AS (SELECT query_id, src AS v, dst AS nb FROM edges UNION ALL SELECT query_id, dst, src FROM edges),
degrees AS (SELECT query_id, v AS video_id, count(DISTINCT nb) AS degree FROM ends GROUP BY ALL),
capped AS (
    SELECT n.query_id, n.video_id, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree,
           row_number() OVER (PARTITION BY n.query_id ORDER BY coalesce(d.degree, 0) DESC, n.video_id) <= 250 AS kept
    FROM nodes n LEFT JOIN degrees d ON d.query_id = n.query_id AND d.video_id = n.video_id
),
capped_flags AS (
    SELECT *, sum(CAST(kept AS INTEGER)) OVER (PARTITION BY query_id) < 5 AS too_small FROM capped
),
phrase_counts AS (
    SELECT query_id, phrase, count(*) AS count FROM (
        SELECT query_id, unnest(list_concat(
            list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]),
            list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]))) AS phrase
        FROM (SELECT query_id, regexp_extract_all(lower(title), '[a-z0-9'']+') AS t FROM kw_rows))
    GROUP BY ALL
),
node_bigrams AS (
    SELECT query_id, video_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS phrase,
           unnest(range(1, len(t))) AS p
    FROM (SELECT query_id, video_id, regexp_extract_all(lower(title), '[a-z0-9'']+') AS t FROM nodes)
),
top_phrase AS (
    SELECT n.query_id, n.video_id, coalesce(f.phrase, '—') AS top_phrase FROM nodes n
    LEFT JOIN (
        SELECT b.query_id, b.video_id, b.phrase FROM node_bigrams b
        JOIN phrase_counts c ON c.query_id = b.query_id AND c.phrase = b.phrase AND c.count >= 2
        QUALIFY row_number() OVER (PARTITION BY b.query_id, b.video_id ORDER BY b.p) = 1
    ) f ON f.query_id = n.query_id AND f.video_id = n.video_id
)"""


_GRAPH_CTE = _graph_cte()

GRAPH_NODES_SQL = _GRAPH_CTE + "\nSELECT query_id, video_id, title, uploader, views, source FROM nodes"
NODES_MISSING_METADATA_SQL = _GRAPH_CTE + "\nSELECT query_id, video_id FROM nodes WHERE source <> 'rows'"
TOPIC_GRAPH_EDGES_SQL = _GRAPH_CTE + "\nSELECT query_id, src, dst, weight FROM edges"
CAP_GRAPH_BY_DEGREE_SQL = _GRAPH_CTE + "\nSELECT query_id, video_id, degree, kept, too_small FROM capped_flags"
TOPIC_GRAPH_SQL = _GRAPH_CTE + """
SELECT e.query_id, e.src, e.dst, e.weight FROM edges e
JOIN capped s ON s.query_id = e.query_id AND s.video_id = e.src AND s.kept
JOIN capped d ON d.query_id = e.query_id AND d.video_id = e.dst AND d.kept"""
NODE_TOP_PHRASE_SQL = _GRAPH_CTE + "\nSELECT query_id, video_id, top_phrase FROM top_phrase"
NODE_ATTRIBUTES_SQL = _GRAPH_CTE + """
SELECT n.query_id, n.video_id, n.uploader AS "group",
       CAST(dense_rank() OVER (PARTITION BY n.query_id ORDER BY n.uploader) - 1 AS INTEGER) AS group_index,
       least(greatest(2.0 * ln(1 + n.views), 8.0), 35.0) AS size
FROM nodes n JOIN capped c ON c.query_id = n.query_id AND c.video_id = n.video_id AND c.kept"""
