"""Queries that run each corpus operator with production settings on the full tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding) as Parquet. Most queries report counts and checksums instead of the text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.llm import (
    line_templates,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    scoring,
    sharding,
    substrings,
    tokens,
    toxicity,
)
from histore.llm.words import WORD_PATTERN
from histore.sources.schemas import source_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
SHARDS = 24
SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"
END_TOKEN_ID = 0


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(corpus_dir, name))


def build_source_mix(docs: DataFrame) -> DataFrame:
    """Add per-document copy counts for a mix of 150% of the corpus word count, capped at two epochs per source."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        volume=MIX_VOLUME,
        max_copies=2,
    )


def pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, split them into pieces, and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    tokenized = tokens.tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_TOKEN_ID
    )
    return tokenized.withColumn("ids_crc32", F.crc32("token_ids"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    mix = build_source_mix(read_table(spark, corpus_dir, "documents"))
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 35-word spans that repeat in the corpus, and report word counts and a checksum per document."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, corpus_dir, "documents"), 35
    )
    kept_words = F.concat_ws(
        " ", F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over five-word shingles."""
    clustered = minhash.find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), minhash.SimilarityConfig(percent=85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with language models trained on six of seven corpus folds."""
    held_out = _in_fold(2, of=7)
    scored = scoring.score_documents(
        read_table(spark, corpus_dir, "documents"), ~held_out
    )
    score_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    ]
    return scored.select("doc_id", held_out.alias("held_out"), *score_cols)


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text metrics and quality filter result, with cutoffs calibrated per language."""
    evaluated = quality.evaluate_quality(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.expr("array_join(failed_rules, ',') AS reasons"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    return sharding.assign_shards(
        read_table(spark, corpus_dir, "documents"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more distinct texts."""
    cleaned = line_templates.drop_template_lines(
        read_table(spark, corpus_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", "dropped_lines", "templates", "kept_text"
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack pieces into 2,048-token sequences and return each piece's sequence id and offset."""
    unpacked = pieces(read_table(spark, corpus_dir, "documents")).drop("token_ids")
    return packing.pack_pieces(unpacked, packing.SequenceCapacity(SEQUENCE_TOKENS))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 other vectors by quantized inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize(F.col("embedding"), 64).alias("vector")
    )
    return neighbours.find_top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 20
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids match no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
