"""The corpus operations applied to a folder of stored tables.

Each function takes ``(spark, data_dir)``; the folder holds one Parquet dataset
``<table>.parquet`` for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.collocations import mine_phrases
from cargolens.llm.common import fold
from cargolens.llm.divergence import audit_sources
from cargolens.llm.embeddings import link_embeddings
from cargolens.llm.langid import identify_languages, learn_languages
from cargolens.llm.licenses import scan_licenses
from cargolens.llm.line_quality import judge_lines, learn_lines
from cargolens.llm.mixing import mix_sources
from cargolens.llm.ngram_join import join_similar
from cargolens.llm.packing import pack_documents
from cargolens.llm.scoring import score_texts
from cargolens.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity
from cargolens.llm.urls import judge_urls
from cargolens.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the documents packed along the curve into sequences of 1024 ids."""
    return pack_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by its host's reputation."""
    return judge_urls(table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by word 5-grams."""
    return join_similar(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near duplicates among those of its label, and whether it is kept."""
    return link_embeddings(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out quarter."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(documents.select("doc_id", "text"), learn_languages(documents)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    return score_texts(table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept, by its content lines."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_lines(documents, learn_lines(documents, table(spark, data_dir, "labels"))).drop("text", "boilerplate")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms each of them overuses."""
    return audit_sources(table(spark, data_dir, "documents"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return mine_phrases(table(spark, data_dir, "documents"))
