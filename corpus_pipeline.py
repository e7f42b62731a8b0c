"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns. Empty
input produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmill.llm import decontamination, near_duplicates, quality, queries, secret_scan
from regmill.llm.frames import split_by_id_bitmap
from regmill.llm.spans import redact
from regmill.session import build_session
from regmill.sources.tables import read_table
from regmill.storage import Scratch, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or model. Null or empty text is too short."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_pack_metadata(docs), model)
        .filter("kept")
        .select(*_unpack_metadata(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near duplicates.

    Unrelated texts that share an ID are all kept. Rows with a null ID are dropped because later
    stages cannot track them.
    """
    return near_duplicates.deduplicate_documents(docs.filter(F.isnotnull("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of a benchmark item, and all rows sharing their IDs."""
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = materialize(
        contamination.filter("contaminated").select("doc_id"), "contaminated"
    )
    candidate_docs, clean_docs = split_by_id_bitmap(docs, contaminated_ids)
    has_same_id = F.col("suspect.doc_id").eqNullSafe(F.col("tainted.doc_id"))
    return clean_docs.union(
        candidate_docs.alias("suspect").join(
            contaminated_ids.alias("tainted"), has_same_id, "anti"
        )
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    model = secret_scan.fit_secret_model(secret_scan.generate_training_strings(docs))
    scanned = secret_scan.find_secrets(_pack_metadata(docs), model)
    redacted = scanned.withColumn("text", redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("secrets") > 0, length).otherwise(
            F.col("others.n_chars")
        )
        redacted = redacted.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return redacted.select(*_unpack_metadata(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign its chunks to sequences. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage writes Parquet to a subdirectory of `output` named after the stage. `output` defaults
    to a scratch directory.
    """
    output = output or Scratch.new(spark, "corpus").uri
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _quote_column_names(docs: DataFrame) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in docs.columns]


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that operators cannot overwrite them."""
    return docs.select(
        "text", F.struct(*_quote_column_names(docs.drop("text"))).alias("others")
    )


def _unpack_metadata(docs: DataFrame) -> list[Column | str]:
    return [
        name if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
    ]


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    with build_session() as session, Scratch.of_run(session):
        run(session, data_dir, output_dir)
