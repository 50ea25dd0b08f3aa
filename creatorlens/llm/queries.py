"""Queries over a folder of tables, each a thin use of one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.byte_bpe import ByteBpe
from creatorlens.llm.decontamination import benchmark_overlap, covered_words
from creatorlens.llm.lexical_search import search
from creatorlens.llm.licenses import license_notices
from creatorlens.llm.near_duplicates import near_duplicates
from creatorlens.llm.personal_data import KINDS, find_personal_data
from creatorlens.llm.quality_model import quality_score, train
from creatorlens.llm.quality_rules import quality_verdicts
from creatorlens.llm.repeated_passages import remove_repeated_passages
from creatorlens.llm.scratch import shared_folder
from creatorlens.llm.sharding import assign_shards
from creatorlens.llm.token_files import read_token_files, tokenized, write_token_files
from creatorlens.llm.whitening import fit_whitening, whiten


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests to compare runs by."""
    bpe = ByteBpe(spark, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = _table(spark, sf_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select("doc_id", "ids", bpe.decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_positions(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids stand in the corpus's token files, and their checksum, read back from the files."""
    tokens = tokenized(_table(spark, sf_dir, "documents"), _tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    path = shared_folder(spark)
    write_token_files(tokens, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = benchmark_overlap(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words("hits").alias("n_hit"),
        F.coalesce(F.array_size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hits").isNotNull().alias("contaminated"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names, with the places of the short phrases."""
    docs, notices = license_notices(_table(spark, sf_dir, "documents"))
    exact = F.when(F.col("exact"), F.col("start")).cast("long")
    per_document = notices.groupBy("key").agg(
        F.count(exact).alias("n_base"),
        F.min(exact).alias("first_word"),
        F.max(exact).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    return docs.join(per_document, "key", "left").drop("key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of text quality, learnt from three quarters of the labelled ids; the others are held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold too."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes, where documents with equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")
    )
    return assign_shards(rows, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_verdicts(_table(spark, sf_dir, "documents")).select(*columns)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data or secrets: ``kind:start:end`` for each span."""
    found = find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(*kinds: str) -> Column:
        of = lambda kind: F.transform(f"spans.{kind}", lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))
        return F.array_join(F.concat(*(of(kind) for kind in kinds)), ",")

    basic = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id",
        *(F.size(f"spans.{kind}").cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(*basic), 256).alias("base_sha256"),
        listed(*KINDS).alias("spans"),
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, sf_dir, "documents")).drop("key")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest principal components, scaled to a variance of 1; a row for each component."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, "embedding", components=16)
    rows = whiten(vectors, model, "embedding", "whitened").select(
        "vec_id", F.expr("try_cast(whitened.deviation as bigint)").alias("deviation"), F.posexplode("whitened.values").alias("place", "whitened")
    )
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def search_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its terms."""
    return search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), top=50)
