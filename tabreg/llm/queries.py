"""The operators applied to whole tables.

Each query takes ``(spark, base)`` with ``base`` a folder of Parquet tables
(``documents``, ``labels``, ``pages``, ``benchmark``) and returns one row per
document or page.  Long results are given as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.bpe import encode_documents
from tabreg.llm.decontamination import find_benchmark_text
from tabreg.llm.fill_in_middle import move_middles, restored
from tabreg.llm.fingerprints import as_hex, fingerprint_documents, likeness, with_next
from tabreg.llm.fingerprints import fingerprint as fingerprint_of
from tabreg.llm.language import identify_language, language_samples
from tabreg.llm.licenses import scan_licenses
from tabreg.llm.manifest import build_manifest, folded, leaf_hash
from tabreg.llm.near_duplicates import near_duplicates
from tabreg.llm.page_text import extract_main_text
from tabreg.llm.quality import fit_quality, score_quality
from tabreg.llm.secrets import PATTERNS, find_secrets
from tabreg.llm.sharding import assign_shards
from tabreg.llm.toxicity import fit_toxicity, score_toxicity
from tabreg.sources.tables import read_table

SHARDS = 24


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the
    CRC-32 of the key's digits.  Null keys are learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which
    items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, base, "benchmark"), keeps=("doc_id",))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents dealt evenly into shards, with their size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS, key=("doc_id",)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of each document and of an edit that replaces its second
    half by the start of the next document, with the likeness of both, and of
    the next document."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(fingerprint_documents(docs), "doc_id", ("text", "fingerprint"), F.xxhash64("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next"), edited.alias("edited"))
    docs = docs.withColumn("edited_print", fingerprint_of(F.col("edited")))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not
    held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out()).join(labels, "doc_id"))
    return score_toxicity(docs, model, keeps=("doc_id",)).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, base, "pages"), keeps=("page_id", "url"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and signatures of every document."""
    found = scan_licenses(read_table(spark, base, "documents").select("doc_id", "text"), keeps=("doc_id",))
    base_labels = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    signatures = F.transform("signatures", lambda s: s["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["first_word"])).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, signatures)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("signatures", lambda s: s["confidence"])), F.lit(0.0)).alias("score"),
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    groups = near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text
    that they decode to."""
    coded = encode_documents(read_table(spark, base, "documents").select("doc_id", "text"), keeps=("doc_id",))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, base, "documents")
    samples = language_samples(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), samples, keeps=("doc_id",))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Each document's proof that it belongs to the dataset, tried on tampered
    copies: every third document's text is lower-cased before the check."""
    docs = read_table(spark, base, "documents")

    def leaf(text: Column) -> Column:
        return leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars").cast("long"), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(lowered))
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), tampered.alias("tampered"))
    proven = build_manifest(leaves, "lang", ("doc_id",)).withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def middles_moved(spark: SparkSession, base: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with digests of
    the output and of the text restored from it."""
    moved = move_middles(read_table(spark, base, "documents").select("doc_id", "text"), keeps=("doc_id",))
    return moved.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are worth keeping: not too short, not repeating
    themselves, and good by trees learned from the labelled documents that are
    not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(~held_out()).join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return score_quality(docs, model, keeps=("doc_id",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("good")).alias("kept")
    )
