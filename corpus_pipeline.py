"""Prepare documents for training: from raw texts to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps of docs, with the
same columns; the last one returns packed sequences. run writes every stage's result
to the shared folder and hands it to the next, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import decontamination, jaccard_join, language_id, packing, substring_dedup
from cohortkit.llm.queries import is_held_out, table, tokenizer_json
from cohortkit.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language."""
    trees = language_id.fit_languages(docs.where(~is_held_out()))
    return language_id.keep_identified(docs, trees)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles of five words."""
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words that occur earlier, and drop texts of which nothing is left."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.where("n_removed = 0 OR n_removed < n_words").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut all tokens into sequences of power-of-two lengths, with their ids."""
    return packing.pack(docs, tokenizer_json(), with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to documents and return the packed sequences."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
