"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept; its result is stored
before the next begins, so a lost executor costs at most part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cargolens.llm.common import stored
from cargolens.llm.langid import UNKNOWN, identify_languages, learn_languages
from cargolens.llm.mixing import mix_sources, repeat_copies
from cargolens.llm.ngram_join import join_similar
from cargolens.llm.packing import pack_documents
from cargolens.llm.queries import table
from cargolens.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic by the model learnt from the stored labels."""
    model = learn_toxicity(documents, table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).where(f"toxicity < {THRESHOLD}").select(documents.columns)


def keep_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the learnt languages; texts without letters go."""
    found = identify_languages(documents, learn_languages(documents))
    return found.where(found["lang_pred"] != UNKNOWN).select(documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = join_similar(documents)
    return documents.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(documents.columns)


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_copies(mix_sources(documents)).select(documents.columns)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 ids."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    documents = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return documents
