"""One job per operator over the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm.common import fold, read_table
from ridership.llm.contamination import contamination
from ridership.llm.filters import filter_interactions
from ridership.llm.jaccard import similar_documents
from ridership.llm.language import fit_languages, identify_language
from ridership.llm.likelihood import score_documents
from ridership.llm.mixing import mix_sources
from ridership.llm.passages import remove_repeated_passages
from ridership.llm.personal import personal_data_digests
from ridership.llm.topk import quantised, top_k
from ridership.llm.toxicity import score_toxicity
from ridership.llm.warc import capture_inventory, read_captures, write_warc
from ridership.session import run_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_language(docs.select("doc_id", "text"), *fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document; a tenth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC files hold of every page, read back from them."""
    folder = run_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return capture_inventory(read_captures(spark, folder))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_sentences", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data_digests(read_table(spark, data_dir, "documents"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
