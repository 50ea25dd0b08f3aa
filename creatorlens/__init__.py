"""Channel and video analytics on Spark.

The package turns landed video-site API responses and a stored channel/video
warehouse into reports, growth and outlier analyses, keyword and topic-graph
mining, and view-prediction features and models.  Every operator is a
DataFrame -> DataFrame function that answers for all channels (or all keyword
sessions) in one distributed job.

Layout:

* ``functions``  column expressions (ratios, clipping, ISO-8601 parsing, title tokens)
* ``sources``    readers of stored tables and landed responses, versioned table writes
* ``operators``  the analyses themselves (features, reports, growth, outliers, keywords, graph, ingest)
* ``models``     splits, metrics, tree ensembles, the MLP estimator, search and bundles
* ``plans``      named jobs over a folder of tables, plus skew-aware partitioning helpers
* ``streaming``  continuous ingestion and velocity with Structured Streaming
"""

__version__ = "0.1.0"
