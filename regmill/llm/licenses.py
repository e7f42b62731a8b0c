"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Each word n-gram in a document is joined to its occurrences in the templates. Each hit votes for a
diagonal: its document position minus its template position. A verbatim copy puts all its votes on
one diagonal; inserted or deleted words shift later votes to a nearby one. Only votes and keys are
shuffled, never the document text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regmill.llm.frames import with_struct_fields
from regmill.llm.license_templates import TEMPLATES, Template
from regmill.llm.spans import lower_ascii
from regmill.operators.skew import lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and license `matches`, sorted by start position.

    Words are runs of letters and digits, with A-Z lowercased. Each match has `start` and `end` word
    offsets, the `template` index, its `label`, and a `score`: the number of words matched in order,
    divided by the longer of the template and span lengths. Diagonals at most `max_shift` apart are
    merged into one match, except for exact phrases, where each occurrence is a separate match.

    Texts are not truncated, and null text has no words. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    templates_df = _create_templates_df(documents.sparkSession, templates)
    min_template_words = (
        templates_df.agg(F.min(F.size("words"))).first()[0] or ngram_size
    )
    sizes = sorted({min(min_template_words, ngram_size), ngram_size})
    votes = _match_ngrams(documents, _build_template_ngrams(templates_df, sizes), sizes)
    # Deduplicate votes from repeated rows, then repartition by document once for all later steps.
    bands = _group_by_diagonal_band(
        votes.distinct().repartition("doc_id", "text_hash"), max_shift
    )
    chained = with_struct_fields(bands, _chain_matches(F.col("votes")))
    span_words = F.col("end") - F.col("start")
    score = F.col("agreeing") / F.greatest(span_words, "template.n_words")
    match = F.struct(
        "start",
        "end",
        F.col("template.number").alias("template"),
        "template.label",
        score.alias("score"),
    )
    valid_match = F.when(
        F.isnotnull("template") & (score >= F.col("template.min_score")), match
    )
    matches = F.sort_array(F.collect_list(valid_match)).alias("matches")
    key = F.struct("doc_id", "text_hash").alias("key")
    doc_matches = (
        chained.groupBy(*_DOCUMENT_COLUMNS)
        .agg(matches)
        .select(key, "n_words", "matches")
    )
    row_keys = documents.select("doc_id", _text_hash()).select(key)
    return lookup_join(row_keys, doc_matches, ["key"]).select(
        "key.doc_id", "n_words", "matches"
    )


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _ngram_hash(size: int) -> Column:
    words = (F.get("words", F.col("place") + offset) for offset in range(size))
    return F.xxhash64(F.lit(size), *words)


def _create_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a template DataFrame from JVM-side literals, dropping templates with no words."""
    entries = (
        F.struct(
            *map(
                F.lit, (index, template.label, float(template.min_score), template.text)
            )
        )
        for index, template in enumerate(templates)
    )
    schema = (
        "array<struct<number: int, label: string, min_score: double, text: string>>"
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*entries).cast(schema))
    )
    return templates_df.withColumn("words", _split_words(F.col("text"))).filter(
        F.size("words") > 0
    )


def _build_template_ngrams(templates_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode each template into n-grams, using the larger size unless it is too short."""
    is_long = F.size("words") >= sizes[-1]
    size = F.when(is_long, sizes[-1]).otherwise(sizes[0])
    positions = F.explode(F.sequence(F.lit(0), F.size("words") - size))
    template = F.struct(
        "number", "label", "min_score", F.size("words").alias("n_words")
    )
    return templates_df.withColumn("place", positions).select(
        F.when(is_long, _ngram_hash(sizes[-1]))
        .otherwise(_ngram_hash(sizes[0]))
        .alias("gram_hash"),
        F.slice("words", F.col("place") + 1, size).alias("gram"),
        F.col("place").alias("template_place"),
        template.alias("template"),
    )


def _match_ngrams(
    documents: DataFrame, template_ngrams: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per document-template n-gram match, and at least one row per document."""
    words = _split_words(F.col("text").cast("string")).alias("words")
    tokenized = with_struct_fields(
        documents.select("doc_id", "text"), F.struct(_text_hash(), words)
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - sizes[0], F.lit(0)))
    doc_ngrams = tokenized.withColumn("place", F.explode(positions)).withColumn(
        "gram_hash", F.explode(F.array(*map(_ngram_hash, sizes)))
    )
    # Compare the actual words to rule out hash collisions.
    is_match = F.isnotnull("gram")
    for offset in range(sizes[-1]):
        expected = F.get("gram", offset)
        is_match &= F.isnull(expected) | expected.eqNullSafe(
            F.get("words", F.col("place") + offset)
        )
    vote = F.struct("place", "template_place", F.size("gram").alias("size"))
    return (
        doc_ngrams.join(F.broadcast(template_ngrams), "gram_hash", "left")
        .filter(is_match | (F.col("place") == 0))
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.col("template")).alias("template"),
            F.when(is_match, vote).alias("vote"),
        )
    )


def _group_by_diagonal_band(votes: DataFrame, max_shift: int) -> DataFrame:
    """Group `votes` by diagonal, then merge nearby diagonals into bands."""
    diagonal = (F.col("vote.place") - F.col("vote.template_place")).alias("diagonal")
    diagonals = votes.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    # Do not merge across a shift that would by itself push the score below `min_score`.
    shift_tolerance = (1 - F.col("template.min_score")) * F.col("template.n_words")
    shift = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        diagonals.withColumn(
            "is_apart", shift > F.least(F.lit(max_shift), shift_tolerance)
        )
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _chain_matches(votes: Column) -> Column:
    """Chain votes by position, counting words matched in order in both document and template."""

    def make_state(
        start: Column, end: Column, template_end: Column, n_matched: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            template_end.alias("template_end"),
            n_matched.alias("agreeing"),
        )

    def extend_chain(chain: Column, vote: Column) -> Column:
        end = vote["place"] + vote["size"]
        template_end = vote["template_place"] + vote["size"]
        n_added = F.least(
            vote["size"], end - chain["end"], template_end - chain["template_end"]
        )
        # Restart a single-n-gram chain if a later vote starts at the same or an earlier template
        # position.
        should_restart = (chain["agreeing"] <= vote["size"]) & (
            template_end <= chain["template_end"]
        )
        return (
            F.when(
                (chain["agreeing"] == 0) | should_restart,
                make_state(vote["place"], end, template_end, vote["size"]),
            )
            .when(
                n_added > 0,
                make_state(
                    chain["start"], end, template_end, chain["agreeing"] + n_added
                ),
            )
            .otherwise(chain)
        )

    return F.aggregate(votes, make_state(*[F.lit(0)] * 4), extend_chain)
