"""Predefined corpus jobs that read the `documents`, `pages`, `labels` and `benchmark` tables from a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.llm import quality
from platbook.llm.columns import in_fold
from platbook.llm.decontamination import find_leaks
from platbook.llm.language import fit_language_model, identify_languages
from platbook.llm.main_text import extract_main_text, fit_extractor
from platbook.llm.minhash import MinHash
from platbook.llm.mixing import MixConfig, plan_mix, round_robin_weights
from platbook.llm.near_duplicates import find_near_duplicate_clusters
from platbook.llm.sharding import assign_shards, write_shards
from platbook.llm.starter_pages import generate_synthetic_pages
from platbook.llm.substrings import remove_repeated_passages
from platbook.llm.toxicity import fit_toxicity_model, score_toxicity
from platbook.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from platbook.sources.folder import DataFolder
from platbook.sources.frames import ensure_min_partitions
from platbook.sources.scratch import materialize, scratch_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 24

# Reference DuckDB queries for validating the output of two of the jobs.
DEDUPLICATED_PASSAGES_SQL = (
    Path(__file__).with_name("deduplicated_passages.sql").read_text(encoding="utf-8")
)
NEAR_DUPLICATES_SQL = (
    Path(__file__).with_name("near_duplicates.sql").read_text(encoding="utf-8")
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using `URL_RULES`, falling back to a model trained on hostname keyword labels."""
    urls = DataFolder(spark, data_dir).read("pages").select("page_id", "url")
    classified = classify_urls(urls, fit_url_model(label_by_keywords(urls)), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize quality metrics for every document, then apply the base and standard policies."""
    metrics = materialize(quality.compute_quality_metrics(_texts(spark, data_dir)))
    results = quality.apply_policy(metrics, quality.STANDARD_POLICY).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failure_bits",
        "policy",
        "failed_rules"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that the standard policy would gain or lose by toggling each quality rule."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(_texts(spark, data_dir)),
        quality.STANDARD_POLICY,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = _texts(spark, data_dir, "lang", in_fold(2, 4).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and return word counts and a hash of each cleaned document."""
    cleaned = remove_repeated_passages(_texts(spark, data_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using `SOURCE_WEIGHTS` and `MIX_CONFIG`, and report the words sampled from each document."""
    mix = plan_mix(
        DataFolder(spark, data_dir).read("documents"),
        round_robin_weights(*SOURCE_WEIGHTS),
        MIX_CONFIG,
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page with an extractor trained on synthetic pages."""
    pages = ensure_min_partitions(
        DataFolder(spark, data_dir).read("pages").select("page_id", "url", "html")
    )
    extracted = extract_main_text(pages, fit_extractor(generate_synthetic_pages(spark)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence. A third of the labels are held out of training."""
    held_out = in_fold(1, 3)
    docs = _texts(spark, data_dir, held_out.alias("held_out"))
    model = fit_toxicity_model(
        docs, DataFolder(spark, data_dir).read("labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", "held_out", "score", predicted, "terms", "evidence", "weak_terms"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Shuffle the documents into `NUM_SHARDS` directories under `path` (default: scratch), and return a manifest."""
    sharded = assign_shards(
        DataFolder(spark, data_dir).read("documents").select("doc_id", "text"),
        NUM_SHARDS,
    )
    return write_shards(sharded, path or scratch_path(spark, "shards")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the match locations."""
    return find_leaks(
        _texts(spark, data_dir), DataFolder(spark, data_dir).read("benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_clusters(
        _texts(spark, data_dir), MinHash(shingle_words=2, threshold=0.8)
    )


def _texts(spark: SparkSession, data_dir: str, *extra_cols: str | Column) -> DataFrame:
    return ensure_min_partitions(
        DataFolder(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *extra_cols)
    )
