"""Named keyword and topic-graph jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import graph, keywords, session_overlap, sketches
from creatorlens.session import prepare
from creatorlens.sources import landed
from creatorlens.sources.tables import read_table


def _landed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, base, "search_responses"), read_table(spark, base, "video_responses")


def merge_seed_and_related(spark: SparkSession, base: str) -> DataFrame:
    search, _ = _landed(spark, base)
    return keywords.merge_seed_and_related(search)


def keyword_video_rows(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.keyword_video_rows(search, videos).drop("tags")


def opportunity_score(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.opportunity_score(keywords.session_totals(search), keywords.keyword_video_rows(search, videos))


def top_keyword_videos(spark: SparkSession, base: str, metric: str = "views_per_day", n: int = 25) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.top_keyword_videos(keywords.keyword_video_rows(search, videos), metric, n)


def tag_frequency(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.tag_frequency(keywords.keyword_video_rows(search, videos))


def phrase_frequency(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.phrase_frequency(keywords.keyword_video_rows(search, videos))


def discovered_channels(spark: SparkSession, base: str) -> DataFrame:
    search, _ = _landed(spark, base)
    return keywords.discovered_channels(landed.search_results(search, 50))


def title_to_query(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.title_to_query(keywords.anchors_with_titles(search, videos))


def search_catalog(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    return keywords.search_catalog(search, videos)


def related_videos(spark: SparkSession, base: str) -> DataFrame:
    search, videos = _landed(spark, base)
    rows, _ = keywords.related_videos(search, videos)
    return rows


def _graph_inputs(spark: SparkSession, base: str):
    search, videos = _landed(spark, base)
    seeds = landed.search_results(search, 50)
    related = keywords.related_for_anchors(search, keywords.seed_anchors(seeds))
    rows = keywords.keyword_video_rows(search, videos)
    nodes = graph.graph_nodes(rows, related, landed.video_metadata(search, videos))
    return rows, related, nodes


def _edges(spark: SparkSession, base: str, min_views: int = 0):
    rows, related, nodes = _graph_inputs(spark, base)
    sets, edges = graph.topic_graph_edges(nodes, related, min_views)
    return rows, nodes, sets, edges


def graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    _, _, nodes = _graph_inputs(spark, base)
    return nodes


def nodes_missing_metadata(spark: SparkSession, base: str) -> DataFrame:
    _, _, nodes = _graph_inputs(spark, base)
    return graph.nodes_missing_metadata(nodes)


def topic_graph_edges(spark: SparkSession, base: str, min_views: int = 0) -> DataFrame:
    _, _, _, edges = _edges(spark, base, min_views)
    return edges


def cap_graph_by_degree(spark: SparkSession, base: str, max_nodes: int = 250) -> DataFrame:
    _, _, kept, edges = _edges(spark, base)
    return graph.cap_graph_by_degree(kept, edges, max_nodes)


def node_top_phrase(spark: SparkSession, base: str) -> DataFrame:
    rows, _, nodes = _graph_inputs(spark, base)
    return graph.node_top_phrase(nodes, keywords.phrase_counts(rows))


def node_attributes(spark: SparkSession, base: str, color_by: str = "channel") -> DataFrame:
    rows, nodes, kept, edges = _edges(spark, base)
    capped = graph.cap_graph_by_degree(kept, edges)
    return graph.node_attributes(capped, nodes, graph.node_top_phrase(nodes, keywords.phrase_counts(rows)), color_by)


def topic_graph(spark: SparkSession, base: str, max_nodes: int = 250) -> DataFrame:
    _, _, kept, edges = _edges(spark, base)
    return graph.topic_graph(edges, graph.cap_graph_by_degree(kept, edges, max_nodes))


def approx_tag_frequency(spark: SparkSession, base: str) -> DataFrame:
    _, videos = _landed(spark, base)
    return sketches.approx_tag_frequency(videos)


def keyword_session_overlap(spark: SparkSession, base: str) -> DataFrame:
    search, _ = _landed(spark, base)
    return session_overlap.keyword_session_overlap(search)
