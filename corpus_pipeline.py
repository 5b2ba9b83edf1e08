"""From raw documents to training tokens: filter, deduplicate, mix and encode, stage by stage.

Every stage takes the documents the stage before kept.  ``run`` writes each
stage's result to the shared checkpoint folder and goes on from there, so a
lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.automaton import encode_documents
from auditload.llm.mixing import mix_sources
from auditload.llm.quality import judge_quality
from auditload.llm.repeats import repeated_ranges, without_repeats
from auditload.llm.similarity import similar_groups
from auditload.llm.tables import if_small, read_table, stored, with_own_keys


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return judge_quality(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents sharing 80 of 100 five-word sequences, directly or through others, the one with the smallest id.

    Rows that repeat both id and text become one; rows without an id take part as documents of their own.
    """
    keyed = with_own_keys(docs)
    groups = similar_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), width=5, percent=80)
    others = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct(), "near_copies")
    return keyed.join(if_small(others, 16), "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the twenty-word passages that appeared earlier; those with nothing left go.

    Texts without such passages stay as they are, white space included.
    Rows that repeat both id and text become one, and rows without an id are cut like all others.
    """
    keyed = with_own_keys(docs)
    texts = keyed.select(F.col("key").alias("doc_id"), "row.text")
    ranges = repeated_ranges(texts)
    touched = if_small(ranges.select("doc_id"), 16)
    cut = without_repeats(texts.join(touched, "doc_id", "left_semi"), ranges=ranges)
    cut = cut.where("kept_text <> ''").select(F.col("doc_id").alias("key"), "kept_text")
    length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    changed = keyed.join(cut, "key").select(F.col("row").withField("text", F.col("kept_text")).withField("n_chars", length).alias("row"))
    untouched = keyed.join(touched.withColumnRenamed("doc_id", "key"), "key", "left_anti").select("row")
    return untouched.select("row.*").unionByName(changed.select("row.*"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until every source has its target weight, in random order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mixture, with their count and digests."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
