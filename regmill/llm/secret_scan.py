"""Secret detection in text, using known regex patterns and a randomness score.

The score is the log-likelihood ratio between character-level models of random strings and ordinary
identifiers. The scan is a single projection in the JVM with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.llm.frames import bounded_sample, join_sample_texts, with_struct_fields
from regmill.llm.markov import LikelihoodRatioModel, fit_likelihood_ratio_model
from regmill.llm.spans import find_regex_spans

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# A value assigned to a credential keyword, a cloud access key id, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

# Words that are common in source code identifiers, regardless of the corpus language.
CODE_VOCABULARY = """
abstract access account action adapter address application array async attribute authentication
backup base batch buffer build button cache callback change check class click client column command
config connection content context controller count create current data database debug default delete
development directory display document download element error event exception execute export factory
field file filter find format function get global group handler header helper image import index
input instance interface internal item java json key layout length library list load local manager
mapping max message method model module name network next node number object option output package
page parser path pool process production project property provider public query queue read release
remove request resource response result row schema security server service session set settings size
source start state status storage stream string style system table target template test thread
timeout type update user util validate value version view width window worker write
""".split()


def generate_training_strings(
    documents: DataFrame, max_documents: int = 300, max_words: int = 4_000
) -> DataFrame:
    """Generate synthetic training strings (`text`, `is_random`) for an unlabeled corpus.

    Up to `max_words` words are sampled from up to `max_documents` documents to represent the corpus
    language, then combined with CODE_VOCABULARY into identifiers in common naming conventions. The
    random strings are hash digests, encoded in the alphabets typically used for keys.
    """
    sampled_ids = bounded_sample(documents.select("doc_id"), max_documents)
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{1,19}(?!\S)"), 0
    )
    words = join_sample_texts(documents, sampled_ids).select(
        F.explode(plain_words).alias("word")
    )
    corpus_words = bounded_sample(words.distinct(), max_words).select(
        "word", F.xxhash64("word").alias("id")
    )
    code_words = documents.sparkSession.range(max_words).select(
        _random_code_word(0).alias("word"), "id"
    )
    parts = [F.lower("word"), _random_code_word(1), _random_code_word(2)]
    texts_by_label = {
        False: _generate_identifiers(parts),
        True: _keys(F.concat_ws(" ", "word", "id")),
    }
    samples = (
        F.struct(text.alias("text"), F.lit(is_random).alias("is_random"))
        for is_random, texts in texts_by_label.items()
        for text in texts
    )
    return corpus_words.unionByName(code_words).select(F.inline(F.array(*samples)))


def fit_secret_model(samples: DataFrame) -> LikelihoodRatioModel:
    """Train both character models on all `samples` with a non-null `text` and `is_random` label."""
    examples = samples.select("text", F.col("is_random").alias("is_positive"))
    return fit_likelihood_ratio_model(examples, order=1, min_share=0.0)


def find_secrets(
    documents: DataFrame,
    model: LikelihoodRatioModel,
    min_length: int = 20,
    min_log_ratio: float = 12.0,
    min_log_ratio_per_character: float = 0.3,
) -> DataFrame:
    """Add a `secrets` column of spans (`kind` and code point offsets), sorted by start, then kind.

    PATTERN_KINDS are matched independently and may overlap. A RANDOM_KIND span is a run of at least
    `min_length` key characters, not already covered by a pattern, whose log-likelihood ratio meets
    both thresholds. Use `spans.redact` to remove the spans from the text.

    Each row's full text is scanned independently, so null or duplicate ids have no effect. Null or
    empty text yields no spans. An existing `secrets` column is replaced; others are kept.
    """
    text = F.col("text")
    log_ratio = model.first_order()

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        scaled_threshold = min_log_ratio_per_character * F.length(match["text"])
        is_unmatched = ~match["text"].rlike(f"^(?:{ACCESS_KEY_PATTERN}|{HEX_PATTERN})$")
        return is_unmatched & (
            log_ratio(match["text"])
            >= F.greatest(scaled_threshold, F.lit(min_log_ratio))
        )

    candidate_pattern = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    spans_by_kind = (
        F.filter(find_regex_spans(text, ASSIGNMENT_PATTERN), has_long_value),
        find_regex_spans(text, ACCESS_KEY_PATTERN),
        find_regex_spans(text, HEX_PATTERN),
        F.filter(find_regex_spans(text, candidate_pattern), is_random),
    )
    ranked = (
        F.transform(spans, _with_rank(rank)) for rank, spans in enumerate(spans_by_kind)
    )
    findings = with_struct_fields(
        documents, F.struct(F.sort_array(F.concat(*ranked)).alias("secrets"))
    )
    return findings.withColumn(
        "secrets", _map_ranks_to_kinds(_drop_nested_random_spans(F.col("secrets")))
    )


def _with_rank(rank: int) -> Callable[[Column], Column]:
    return lambda span: F.struct(
        span["start"].alias("start"),
        F.lit(rank).alias("rank"),
        span["end"].alias("end"),
    )


def _drop_nested_random_spans(spans: Column) -> Column:
    """Drop each RANDOM_KIND span that is contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        is_pattern = span["rank"] < len(PATTERN_KINDS)
        return (
            is_pattern | (index == 0) | (F.get(spans, index - 1)["end"] < span["end"])
        )

    return F.filter(spans, should_keep)


def _map_ranks_to_kinds(spans: Column) -> Column:
    kinds = F.lit([*PATTERN_KINDS, RANDOM_KIND])
    return F.transform(
        spans,
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _random_index(seed: int, num_choices: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_choices))


def _random_code_word(seed: int) -> Column:
    return F.split(F.lit(" ".join(CODE_VOCABULARY)), " ")[
        _random_index(seed, len(CODE_VOCABULARY))
    ]


def _generate_identifiers(words: list[Column]) -> list[Column]:
    number = _random_index(3, 10**12).cast("string")
    date = F.date_add(F.lit("1990-01-01"), _random_index(4, 15_000).cast("int")).cast(
        "string"
    )
    return [
        F.concat(*words),
        F.concat(
            words[1],
            F.initcap(words[0]),
            F.initcap(words[2]),
            F.right(number, F.lit(1)),
        ),
        F.concat(*map(F.initcap, words)),
        F.concat_ws("_", *words),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *words, date),
        F.concat_ws("/", *words, number),
        F.repeat(
            F.lit(list("-_+/0xXA"))[_random_index(5, 8)], 24
        ),  # separators and placeholders
    ]


def _keys(seed: Column) -> list[Column]:
    hex_digest = F.sha2(seed, 224)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/=", "")
    short_hex = F.left(hex_digest, F.lit(28))
    url_safe = F.translate(base64, "+/=", "-_")
    return [
        short_hex,
        F.upper(short_hex),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
