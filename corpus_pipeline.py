"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output. Results are materialized to shared storage and read back,
so a failure recomputes at most one stage. This module is part of `platbook.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from platbook.llm.decontamination import drop_contaminated
from platbook.llm.language import fit_language_model, filter_identified_languages
from platbook.llm.minhash import MinHash
from platbook.llm.mixing import plan_mix, round_robin_weights
from platbook.llm.near_duplicates import drop_near_duplicates
from platbook.llm.queries import MIX_CONFIG, NUM_SHARDS, SOURCE_WEIGHTS
from platbook.llm.sharding import assign_shards
from platbook.sources.folder import DataFolder
from platbook.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the `lang` labels and keep the documents whose language it identifies.

    Unlabeled documents are classified too. Texts that are null, contain no letters or match no language are
    dropped. If no document is labeled, the result is empty.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table. Rows are checked independently; null texts are kept."""
    return drop_contaminated(docs, DataFolder(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of the word count.

    Repeated documents keep their id. A null source is its own group, and texts with no words are never sampled.
    """
    return plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS), MIX_CONFIG).draw(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows without filtering, and add or overwrite the `shard` and `slot` columns."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns pass through, and empty input yields empty output."""
    docs = DataFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
