"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and works on what the one before kept.
``run`` writes every stage's result to the shared folder and reads it again.

What a stage removes goes by id and text together, null ids included, so rows
that share an id are judged apart. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm.common import match_rows, read_table
from ridership.llm.contamination import contaminated_runs
from ridership.llm.jaccard import one_of_each_group
from ridership.llm.mixing import mix_sources
from ridership.llm.passages import remove_repeated_passages
from ridership.llm.toxicity import score_toxicity
from ridership.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic; null and empty texts are not."""
    scored = score_toxicity(docs, docs, read_table(spark, data_dir, "labels"))
    return scored.where("predicted = 0").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of each row that is repeated whole."""
    return one_of_each_group(docs).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, if only with an empty text."""
    cleaned = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that share no run of words with the benchmark. Another text of the same id stays."""
    return match_rows(docs, contaminated_runs(docs, read_table(spark, data_dir, "benchmark")), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
