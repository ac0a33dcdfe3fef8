"""From raw documents to token ids: a corpus pipeline in five stages.

Each stage is a function of (spark, docs, root) and takes what the stage before
it kept. ``root`` holds the tables that a stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm.byte_bpe import token_report
from dealflow.llm.exact_dedup import drop_exact_duplicates
from dealflow.llm.language import identify_language, learn_dictionaries, learn_margins
from dealflow.llm.mixing import mix_sources, source_targets
from dealflow.llm.simhash import drop_near_duplicates
from dealflow.llm.vocabularies import tokenizer_file
from dealflow.session import work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear."""
    dictionaries = learn_dictionaries(docs)
    return identify_language(docs, dictionaries, learn_margins(docs, dictionaries)).where("language.accepted").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, the newest."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_variants(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_sources(docs, source_targets(docs, weights=(5, 2, 1))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    return token_report(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_variants),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each result is written to the
    shared work folder and read again, so a lost executor costs no earlier
    stage."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
