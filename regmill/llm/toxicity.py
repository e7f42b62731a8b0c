"""Document toxicity scoring with a convolutional network, and per-language threshold tuning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.llm.convnet import ConvNet, ConvNetConfig, hash_to_buckets
from regmill.llm.frames import (
    get_majority_labels,
    bounded_sample,
    map_texts,
    join_sample_texts,
    with_struct_fields,
)
from regmill.llm.words import (
    ALPHANUMERIC,
    TextBatch,
    sizes_to_offsets,
    list_array,
    struct_array,
)
from regmill.operators.skew import lookup_join

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4_000,
    max_example_words: int = 5_000,
    config: ConvNetConfig = ConvNetConfig(),
) -> ConvNet:
    """Train a word-level classifier for `labels.toxic` on a sample of the labelled documents.

    At most `max_per_class` documents are sampled per class. Those longer than `max_example_words`
    words are dropped, not truncated. The output bias is corrected to the class priors of the full
    label set. Null labels and labels without a matching document are ignored. If either class is
    missing, all texts get the same score.
    """

    def encode(texts: pa.Array) -> pa.Array:
        buckets, word_counts = _hash_words(texts)
        return struct_array(buckets=list_array(sizes_to_offsets(word_counts), buckets))

    majority_labels = get_majority_labels(labels, "toxic")
    toxic, non_toxic = (
        bounded_sample(majority_labels.filter(c), max_per_class)
        for c in ("label", "NOT label")
    )
    texts = join_sample_texts(documents, toxic.unionByName(non_toxic))
    encoded = with_struct_fields(texts, map_texts(encode, "buckets array<int>")).drop(
        "text"
    )
    train_df = encoded.filter(F.size("buckets") <= max_example_words).dropDuplicates(
        ["doc_id"]
    )
    examples = train_df.toArrow().sort_by("doc_id")
    word_buckets = examples["buckets"].combine_chunks()
    word_counts = word_buckets.value_lengths().to_numpy().astype(np.int64)
    model = config.fit(
        word_buckets.flatten().to_numpy(), word_counts, examples["label"].to_numpy()
    )
    for is_toxic, count in majority_labels.groupBy("label").count().collect():
        model.output_bias += (1 if is_toxic else -1) * math.log(
            max(count / max_per_class, 1)
        )
    return model


def score_toxicity(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a `toxicity` score between 0 and 1, computed solely from the full `text`.

    Null text is scored as empty. Rows are scored independently without a shuffle, so null or
    duplicate IDs have no effect. An existing `toxicity` column is replaced; others are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return struct_array(toxicity=model.probabilities(*_hash_words(texts)))

    return with_struct_fields(documents, map_texts(score_batch, "toxicity double"))


def tune_language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `threshold` for each `lang` that maximizes F1 over all its labelled documents.

    Ties go to the threshold closest to DEFAULT_THRESHOLD, then to the higher one.
    """
    labelled = scored.select("doc_id", "lang", "toxicity").join(
        get_majority_labels(labels, "toxic"), "doc_id"
    )
    score_bin = F.floor(F.col("toxicity") * THRESHOLD_STEPS).alias("level")
    histogram = (
        labelled.filter(F.isnotnull("lang")).groupBy("lang", "label", score_bin).count()
    )
    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS)))
    )
    flagged = (F.col("level") >= F.col("step")).cast("int")
    toxic = F.col("label").cast("int")
    count = F.col("count")
    f1 = F.try_divide(
        F.sum(2 * flagged * toxic * count), F.sum((flagged + toxic) * count)
    )
    threshold = F.col("step") / THRESHOLD_STEPS
    sort_key = F.struct(
        F.zeroifnull("f1"), -F.abs(threshold - DEFAULT_THRESHOLD), threshold
    )
    f1_scores = candidates.groupBy("lang", "step").agg(f1.alias("f1"))
    return f1_scores.groupBy("lang").agg(
        F.max_by(threshold, sort_key).alias("threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's language `threshold`, and set `flagged` where toxicity is at or above it.

    Rows whose language is null or has no threshold use DEFAULT_THRESHOLD. Existing `threshold` and
    `flagged` columns are replaced.
    """
    joined = lookup_join(scored.drop("threshold"), thresholds, ["lang"], "left")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("toxicity") >= threshold}
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch.of(texts).lowered().words(ALPHANUMERIC)
    return hash_to_buckets(words.hashes()), words.counts()
