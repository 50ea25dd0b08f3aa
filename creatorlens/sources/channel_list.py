"""The harvest list: one channel reference per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions.columns import strip_ws

DEFAULT_HOST = "videosite.example"


def read_channel_list_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file of the list, one row per line, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def channel_tokens(lines: DataFrame) -> DataFrame:
    """Cleaned references: stripped, comments and blank lines dropped, inline ' #' notes cut.

    Repeated lines stay repeated.
    """
    stripped = lines.select(strip_ws(F.col("line")).alias("_t"))
    kept = stripped.where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    return kept.select(strip_ws(F.substring_index(F.col("_t"), " #", 1)).alias("token"))


def classify_channel_refs(tokens: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Kind ('id', 'handle' or 'name') and lookup value of each distinct token."""
    t = F.col("token")
    is_id = t.startswith("UC") & (F.length(t) >= 20)
    in_url = t.contains(host)
    channel_part = strip_ws(F.regexp_extract(t, r"/channel/([^/]*)", 1))
    url_id = t.contains("/channel/") & channel_part.startswith("UC") & (F.length(channel_part) >= 20)
    handle_part = strip_ws(F.regexp_extract(t, r"/@([^/]*)", 1))
    url_handle = t.contains("/@")
    kind = (
        F.when(is_id, "id")
        .when(in_url & url_id, "id")
        .when(in_url & url_handle, "handle")
        .otherwise("name")
    )
    value = (
        F.when(is_id, t)
        .when(in_url & url_id, channel_part)
        .when(in_url & url_handle, F.concat(F.lit("@"), handle_part))
        .otherwise(t)
    )
    return tokens.select("token").distinct().select("token", kind.alias("kind"), value.alias("value"))


# Reference SQL (DuckDB, tables registered as views under their names); the
# test suite compares the list readers with it.
_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
TOKENS_CTE = f"""
stripped AS (
    SELECT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM channel_list
),
tokens AS (
    SELECT regexp_replace(split_part(t, ' #', 1), '^{_WS}+|{_WS}+$', '', 'g') AS token
    FROM stripped WHERE t <> '' AND NOT starts_with(t, '#')
)"""

READ_CHANNEL_LIST_SQL = "WITH" + TOKENS_CTE + "\nSELECT token FROM tokens"

CLASSIFY_SELECT = f"""
    SELECT token,
           CASE WHEN starts_with(token, 'UC') AND length(token) >= 20 THEN 'id'
                WHEN in_url AND contains(token, '/channel/') AND starts_with(cp, 'UC') AND length(cp) >= 20 THEN 'id'
                WHEN in_url AND contains(token, '/@') THEN 'handle'
                ELSE 'name' END AS kind,
           CASE WHEN starts_with(token, 'UC') AND length(token) >= 20 THEN token
                WHEN in_url AND contains(token, '/channel/') AND starts_with(cp, 'UC') AND length(cp) >= 20 THEN cp
                WHEN in_url AND contains(token, '/@') THEN '@' || hp
                ELSE token END AS value
    FROM (
        SELECT DISTINCT token,
               regexp_replace(regexp_extract(token, '/channel/([^/]*)', 1), '^{_WS}+|{_WS}+$', '', 'g') AS cp,
               regexp_replace(regexp_extract(token, '/@([^/]*)', 1), '^{_WS}+|{_WS}+$', '', 'g') AS hp,
               contains(token, '{DEFAULT_HOST}') AS in_url
        FROM tokens
    )"""

CLASSIFY_CHANNEL_REFS_SQL = "WITH" + TOKENS_CTE + f""",
parts AS (
    SELECT DISTINCT token,
           regexp_replace(regexp_extract(token, '/channel/([^/]*)', 1), '^{_WS}+|{_WS}+$', '', 'g') AS cp,
           regexp_replace(regexp_extract(token, '/@([^/]*)', 1), '^{_WS}+|{_WS}+$', '', 'g') AS hp,
           contains(token, '{DEFAULT_HOST}') AS in_url
    FROM tokens
)
SELECT token,
       CASE WHEN starts_with(token, 'UC') AND length(token) >= 20 THEN 'id'
            WHEN in_url AND contains(token, '/channel/') AND starts_with(cp, 'UC') AND length(cp) >= 20 THEN 'id'
            WHEN in_url AND contains(token, '/@') THEN 'handle'
            ELSE 'name' END AS kind,
       CASE WHEN starts_with(token, 'UC') AND length(token) >= 20 THEN token
            WHEN in_url AND contains(token, '/channel/') AND starts_with(cp, 'UC') AND length(cp) >= 20 THEN cp
            WHEN in_url AND contains(token, '/@') THEN '@' || hp
            ELSE token END AS value
FROM parts"""
