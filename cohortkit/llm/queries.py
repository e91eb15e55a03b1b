"""Jobs over a folder of corpus tables: documents, pages, benchmark and labels.

Each takes (spark, data_dir) and applies one operator, with the settings for
production, to whole tables. Where a job learns from labels, a fifth of the
documents, chosen by a checksum of their ids, is held out of learning.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, filter_audit, html_extraction, jaccard_join, language_id, license_scan, manifest, packing, quality_rules, sharding, substring_dedup, toxicity, url_filter
from cohortkit.session import run_folder

#: Which parts of the web are wanted.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """One document in five; a null id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer_json(folder: str | None = None) -> str:
    """The word-level tokenizer of a folder, which TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as padding-free sequences of up to 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language_id.fit_languages(docs.where(~is_held_out()))
    found = language_id.predict_languages(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~is_held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in phrases of benchmark items, and which items."""
    found = decontamination.find_contamination(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 20 words that occur earlier are removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, tied by links of 85 % common shingles of four words."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"), width=4, percent=85)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by url rules and the standing of its host."""
    rules = spark.sql("SELECT rule, verdict FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS t(rule, verdict)")
    judged = url_filter.judge_pages(table(spark, data_dir, "pages").select("page_id", "url", "html"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality traits of every document, and whether it is kept."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = html_extraction.extract_text(pages, html_extraction.layout_model())
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from all documents, alone and in every order."""
    folder = run_folder(spark, "filter_audit")
    failures = filter_audit.count_failures(spark, f"{data_dir}/documents.parquet", table(spark, data_dir, "labels"), folder)
    return filter_audit.filter_interactions(failures)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents under one root, and whether that root reveals changed texts.

    To show what a check against the root finds, every third document, chosen by a
    checksum of its id, is checked with the capitals of its text in lower case.
    """
    docs = table(spark, data_dir, "documents")
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    is_altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = manifest.value_digest(*fields, F.col("text"))
    found = F.when(is_altered, manifest.value_digest(*fields, altered)).otherwise(leaf)
    proved = manifest.add_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")), "lang", "doc_id")
    proved = proved.withColumn("folded_root", manifest.fold_proof(F.col("found"), F.col("proof")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards, by doc_id, and the shard of each if one is added."""
    tree = sharding.shard_tree(regions=3, racks=2, shards=4)
    raw = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(raw) + 8).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree)).alias("grown_shard"),
    )
    return sharding.number_rows(docs).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")
