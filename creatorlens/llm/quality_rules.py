"""Rules that reject documents of poor quality, with limits taken from the corpus itself.

Statistics of each text (``text_statistics``) give rates: symbols, capitals, marks, repeated lines and so on. For each
language and source, a quantile sketch holds the distribution of each rate. A source's limits are
blended with those of its language, and these with the corpus's, by weights that rise with the documents each has; in the
larger groups, every source weighs the same. A document is rejected if any
rate lies far above its group's middle. How far is measured on the lower half alone, since junk fills the upper one: the
upper quartile is taken to lie as far above the median as the lower one lies below, and the limit is ``FENCE`` times the
distance between the two further up, or the rate's least step if that is more.

Where junk is most of a source, its middle is junk too. So no source's limit exceeds that of its language by more than ``SLACK`` times.

Two fixed rules come first: fewer than ``MIN_WORDS`` words, or more than half of the words within repeated
three-word windows. Rejected documents don't shape the limits.

Words are runs of characters other than ASCII white space. Null texts have none. Null languages and sources are groups
of their own. Repeated rows count each time and get equal verdicts; an empty table stays empty. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.documents import content_key, without
from creatorlens.llm.scratch import written

MIN_WORDS = 50
FENCE = 3.0
SLACK = 2.0
#: Quantiles by which each source counts in its language.
POINTS = 40
#: Documents with which a group's own limits count as much as those of the larger group around it.
GROUP_ROWS = 200
#: The least distance from the upper quartile at which each rate counts as unusual.
RATES = {"symbols": 0.03, "capitals": 0.15, "marks": 0.03, "repeated_lines": 0.2, "repeated_words": 0.2}

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 3


def text_statistics(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """``keep`` and, for each text, counts of words, their characters, symbols, repeated lines and repeated words."""
    whole = docs.select(*keep, F.coalesce(text, F.lit("")).alias("text"))
    words = whole.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    windows = F.when(
        F.size("words") >= _WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - (_WINDOW - 1)),
            lambda i: F.xxhash64(*(F.element_at("words", i + j) for j in range(_WINDOW))),
        ),
    ).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = words.withColumns({"windows": windows, "lines": lines}).select(
        *(c for c in docs.select(*keep).columns),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ).alias("sorted"),
    )
    same = lambda one, i: F.get("sorted", i)["window"] == one["window"]
    repeated = F.filter("sorted", lambda one, i: F.coalesce(same(one, i - 1), F.lit(False)) | F.coalesce(same(one, i + 1), F.lit(False)))
    places = F.sort_array(F.transform(repeated, lambda one: one["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("until")),
        lambda total, at: F.struct(
            (total["n"] + at + _WINDOW - F.greatest(at, total["until"])).alias("n"), (at + _WINDOW).alias("until")
        ),
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0))).drop("sorted")


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The statistics of each document with ``key``, ``base_failed`` and ``kept``."""
    columns = [content_key(doc_id, text, lang, source).alias("key"), F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source")]
    statistics = text_statistics(docs, text, *columns)
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    rates = {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = written(statistics.withColumns(rates).withColumn("base_failed", failed))

    names = list(RATES)
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    groups = written(
        measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in names))
    )
    points = groups.select("lang", "n", F.posexplode(F.arrays_zip(*(F.kll_sketch_get_quantile_double(r, ranks).alias(r) for r in names))))
    points = written(points.select("lang", F.when(F.col("pos") == 0, F.col("n")).alias("n"), *(F.col("col")[r].alias(r) for r in names)))
    merged = [F.sum("n").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in names)]
    languages = points.groupBy("lang").agg(*merged).select(F.col("lang").alias("of"), F.struct("n", *names).alias("language"))
    whole = points.agg(*merged).first()
    corpus = F.struct(F.lit(whole["n"]).cast("long").alias("n"), *(F.lit(whole[r] if whole["n"] else None).cast("binary").alias(r) for r in names))
    chosen = (
        groups.select("lang", "source", F.struct("n", *names).alias("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("of")))
        .withColumn("corpus", corpus)
    )

    def held(rate: str) -> Column:
        common = _blend("language", _limit("language", rate), _limit("corpus", rate))
        return F.least(_blend("own", _limit("own", rate), common), SLACK * common)

    limits = chosen.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *(held(rate).alias(f"{rate}_limit") for rate in names))
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left"
    )
    unusual = F.lit(False)
    for rate in names:
        unusual = unusual | F.coalesce(F.col(rate) > F.col(f"{rate}_limit"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~unusual).drop("limit_lang", "limit_source")


def _blend(group: str, own: Column, around: Column) -> Column:
    """A group's limit and that of the group around it, by weights that shift smoothly with its documents."""
    weight = F.col(f"{group}.n") / (F.col(f"{group}.n") + GROUP_ROWS)
    return weight * own + (1 - weight) * around


def _limit(sketch: str, rate: str) -> Column:
    low, middle = (F.kll_sketch_get_quantile_double(f"{sketch}.{rate}", F.lit(rank)) for rank in (0.25, 0.5))
    high = 2 * middle - low
    return high + F.greatest(FENCE * (high - low), F.lit(RATES[rate]))


def keep_good_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without those that the rules reject."""
    rejected = quality_verdicts(docs, doc_id, text, lang, source).where(~F.col("kept")).select("key")
    return without(docs, written(rejected), doc_id, text, lang, source)
