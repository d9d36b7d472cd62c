"""Pipeline from raw documents to packed training sequences: filter, remove boilerplate, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Stages can also be run independently. All but the last preserve their input
columns, regardless of name. Ids may be null or duplicated, texts are never truncated, and every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.llm import line_templates, minhash, mixing, packing, quality, queries
from histore.llm.frames import stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base check or a rule whose threshold is validated against the labels.

    Null and empty texts fail the base check, and a document exactly at a threshold is kept. A null language is
    treated as its own stratum. Duplicate rows get the same result.
    """
    evaluated_df = quality.evaluate_quality(
        _wrap_input_row(docs, "lang"), queries.read_table(spark, sf_dir, "labels")
    )
    return evaluated_df.filter("kept").select("given.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents with no lines left, and recompute ``n_chars`` if present.

    A recurring line is kept in the text with the lowest id, so one copy of an article with many near-duplicates
    remains. Null and empty texts are unchanged. Identical texts and duplicate rows count once and get the same result.
    """
    cleaned_df = line_templates.drop_template_lines(
        _wrap_input_row(docs), keep_first=True
    )
    updated_row = F.col("given").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        cleaned_df.filter("n_dropped = 0 OR n_dropped < n_lines")
        .select(updated_row.alias("given"))
        .select("given.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity on five-word shingles.

    The lowest id is kept, with nulls ordered last, and duplicate rows are reduced to one. Null and empty texts
    never match another document, so they are kept.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.SimilarityConfig(percent=80, shingle_words=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document to zero, one or two rows so that its source reaches its target weight.

    A null source is treated as its own source. Null and empty texts get only the copies given to every document of
    their source. Duplicate rows are sampled together.
    """
    return mixing.repeat_rows(
        queries.build_source_mix(_wrap_input_row(docs, "source"))
    ).select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and position in a sequence. Every copy of a document is packed.

    A null or empty text produces only the end token. ``doc_id`` is the only input column returned.
    """
    return packing.pack_pieces(
        queries.pieces(docs), packing.SequenceCapacity(queries.SEQUENCE_TOKENS)
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_input_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Copy the input row into a ``given`` struct so that operator output columns cannot overwrite its values."""
    return docs.select("doc_id", "text", *extra_columns, F.struct("*").alias("given"))
