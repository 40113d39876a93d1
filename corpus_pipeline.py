"""Prepare a corpus for language-model training, from raw documents to tokens.

``run(spark, folder)`` reads the ``documents`` table of a folder of Parquet
tables, applies ``STAGES`` in order and returns the last stage's result.  Every
stage is written to shared storage and read again, so a lost executor costs
one stage at most; what a stage leaves there is deleted once the next one is
written.  All stages but the last return the columns of
``documents``; null texts leave at the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.bpe import encode_documents
from tabreg.llm.decontamination import find_benchmark_text
from tabreg.llm.language import UNDETERMINED, identify_language, language_samples
from tabreg.llm.near_duplicates import near_duplicates
from tabreg.llm.queries import held_out
from tabreg.llm.rows import noted_folders, remove_written, written
from tabreg.llm.secrets import redact_secrets
from tabreg.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, which no added column can then replace."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letters.
    Documents whose ``lang`` is missing get the one their text is written in."""
    samples = language_samples(docs.where(~held_out()).select("doc_id", "text", "lang"))
    judged = identify_language(_packed(docs), samples, keeps=("document",))
    # without labelled documents there is nothing to judge by, and all stay
    if not samples:
        return docs
    columns = [F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns]
    return judged.where(F.col("lang_pred") != UNDETERMINED).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = F.struct(F.coalesce("doc_id", F.lit(-1)).alias("row id"), F.xxhash64(*columns).alias("row hash"))
    groups = near_duplicates(docs.select(row.alias("row"), "text"), key="row")
    first = groups.where("row = component_id").select("row.*").distinct()
    kept = docs.select(*columns, row.alias("row")).select(*columns, "row.*").join(first, ["row id", "row hash"], "left_semi")
    # rows that are equal in all columns have one key
    return kept.dropDuplicates(["row id", "row hash"]).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(_packed(docs), read_table(spark, sf_dir, "benchmark"), keeps=("document",))
    return found.where(F.size("passages") == 0).select("document.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; no document is dropped."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids and the text they decode to."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    earlier: list[str] = []
    for name, stage in STAGES:
        with noted_folders() as folders:
            docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_written(spark, earlier + folders[:-1])
        earlier = folders[-1:]
    return docs
