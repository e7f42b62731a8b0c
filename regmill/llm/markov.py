"""Log-likelihood ratio of two character-level Markov models, using only DataFrame operations.

The models are variable-order: a context is retained if it precedes at least `min_share` of either
class's characters, and each character is predicted from its longest retained context. This limits
the model to 2 / `min_share` contexts of each length regardless of training data size, so it can be
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.storage import materialize

# The alphabet: a start/end marker, printable ASCII, and one symbol for all other characters.
_EDGE, _OTHER = "\x1f", "\x7f"
SYMBOLS = ord(_OTHER) - ord(_EDGE) + 1

# Weight of the uniform distribution mixed into every prediction. It keeps characters unseen in
# both classes neutral, even when one class has more training data.
UNIFORM_WEIGHT = 0.02

_CLASSES = ("positive", "negative")


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Stores the `ratios` ln(P(symbol | positive) / P(symbol | negative)) for each `context`.

    `root_ratios` holds the ratios for the empty context, the final backoff for all others.
    """

    order: int
    contexts: DataFrame
    root_ratios: Sequence[float]

    def mean_log_ratios(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the mean per-character log ratio of `text` as `score`, grouped by `keys`."""
        transitions = _explode_transitions(texts, keys, self.order)
        lengths = range(self.order, 0, -1)
        for length in lengths:
            lookup = self.contexts.filter(F.length("context") == length)
            lookup = lookup.toDF(f"context_{length}", f"ratios_{length}")
            is_suffix = F.right("context", F.lit(length)) == F.col(f"context_{length}")
            transitions = transitions.join(F.broadcast(lookup), is_suffix, "left")
        backoff_ratios = (F.get(f"ratios_{length}", "symbol") for length in lengths)
        log_ratio = F.coalesce(
            *backoff_ratios, _array_literal(self.root_ratios)[F.col("symbol")]
        )
        return transitions.groupBy(*keys).agg(F.avg(log_ratio).alias("score"))

    def first_order(self) -> Callable[[Column], Column]:
        """Return a column function that sums a string's log ratios using one character of context.

        The first-order model is a SYMBOLS x SYMBOLS table. It is embedded as a literal so that
        strings inside arrays can be scored in place, without a join.
        """
        context_ratios = dict(self.contexts.filter(F.length("context") == 1).collect())
        rows = (
            context_ratios.get(chr(ord(_EDGE) + prev), self.root_ratios)
            for prev in range(SYMBOLS)
        )
        table = _array_literal([ratio for row in rows for ratio in row])

        def accumulate(acc: Column, character: Column) -> Column:
            total = (
                acc["total"] + table[acc["last"] * SYMBOLS + _symbol_index(character)]
            )
            return F.struct(
                _symbol_index(character).alias("last"), total.alias("total")
            )

        def compute_log_ratio(text: Column) -> Column:
            initial = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
            return F.aggregate(
                F.split(_normalize_and_pad(text, 0), ""), initial, accumulate
            )["total"]

        return compute_log_ratio


def fit_likelihood_ratio_model(
    examples: DataFrame, order: int, min_share: float
) -> LikelihoodRatioModel:
    """Fit the model on all `examples` (`text`, `is_positive`) with Witten-Bell smoothing.

    Examples containing a null are ignored. A class with no examples gets a uniform distribution.
    """
    counts = materialize(_count_contexts(examples, order), "markov-counts")
    totals = counts.filter(F.col("context") == "").first() or dict.fromkeys(_CLASSES, 0)
    frequent_in_positive, frequent_in_negative = (
        F.col(name) >= max(1, min_share * totals[name]) for name in _CLASSES
    )
    frequent = counts.filter(frequent_in_positive | frequent_in_negative)
    node = F.struct(
        F.length("context"),
        *(_next_symbol_counts(name).alias(name) for name in _CLASSES),
    )
    backoff_chains = (
        frequent.select("context", F.explode(_context_suffixes()).alias("suffix"))
        .join(
            frequent.select(F.col("context").alias("suffix"), node.alias("node")),
            "suffix",
        )
        .groupBy("context")
        .agg(F.sort_array(F.collect_list("node")).alias("chain"))
    )
    class_probs = (
        _interpolate_probabilities(F.col("chain")[name]) for name in _CLASSES
    )
    ratios = F.zip_with(
        *class_probs, lambda p_pos, p_neg: F.log(p_pos / p_neg).cast("float")
    )
    contexts = materialize(
        backoff_chains.select("context", ratios.alias("ratios")), "markov-model"
    )
    root = contexts.filter(F.col("context") == "").first()
    return LikelihoodRatioModel(
        order, contexts, root.ratios if root else [0.0] * SYMBOLS
    )


def _array_literal(values: Sequence[float]) -> Column:
    """Build a constant array from a single string to avoid thousands of literal expressions."""
    serialized = ",".join(f"{value:.6g}" for value in values)
    return F.split(F.lit(serialized), ",").cast("array<double>")


def _normalize_and_pad(text: Column, order: int) -> Column:
    symbols = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20-\x7E]", _OTHER)
    return F.concat(F.lit(_EDGE * order), symbols, F.lit(_EDGE))


def _symbol_index(character: Column) -> Column:
    return F.ascii(character) - ord(_EDGE)


def _explode_transitions(
    texts: DataFrame, keep_cols: Sequence[str], order: int
) -> DataFrame:
    """Return a (`context`, `symbol`) row for each character of `text` and for its end marker."""
    # Cast to binary because, unlike a string, it can be sliced in constant time.
    encoded = texts.select(
        *keep_cols,
        _normalize_and_pad(F.col("text"), order).cast("binary").alias("symbols"),
    )
    positions = F.explode(F.sequence(F.lit(1), F.length("symbols") - order))
    symbols = F.col("symbols")
    position = F.col("place")
    return encoded.withColumn("place", positions).select(
        *keep_cols,
        symbols.substr(position, F.lit(order)).cast("string").alias("context"),
        _symbol_index(symbols.substr(position + order, F.lit(1)).cast("string")).alias(
            "symbol"
        ),
    )


def _context_suffixes() -> Column:
    lengths = F.sequence(F.lit(0), F.length("context"))
    return F.transform(lengths, lambda length: F.right("context", length))


def _count_contexts(examples: DataFrame, order: int) -> DataFrame:
    """Compute per-class totals and next-symbol counts for contexts of length 0 to `order`."""
    transitions = _explode_transitions(
        examples.select("text", "is_positive").dropna(), ["is_positive"], order
    )
    max_order_counts = transitions.groupBy("context", "symbol").agg(
        F.count_if("is_positive").alias("positive"),
        F.count_if(~F.col("is_positive")).alias("negative"),
    )
    sums = [F.sum(name).alias(name) for name in _CLASSES]
    by_symbol = F.map_from_entries(
        F.collect_list(F.struct("symbol", F.struct(*_CLASSES)))
    )
    return (
        max_order_counts.withColumn("context", F.explode(_context_suffixes()))
        .groupBy("context", "symbol")
        .agg(*sums)
        .groupBy("context")
        .agg(by_symbol.alias("by_symbol"), *sums)
    )


def _next_symbol_counts(name: str) -> Column:
    """Return a context's next-symbol counts, total and distinct symbol count for class `name`."""
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(SYMBOLS - 1)),
        lambda symbol: F.coalesce(
            F.try_element_at("by_symbol", symbol)[name], F.lit(0)
        ),
    )
    n_distinct = F.greatest(
        F.size(F.array_remove(F.map_values("by_symbol")[name], 0)), F.lit(1)
    )
    return F.struct(
        counts.alias("counts"), F.col(name).alias("total"), n_distinct.alias("kinds")
    )


def _interpolate_probabilities(chain: Column) -> Column:
    """Compute symbol probabilities by interpolating from the shortest context to the longest."""

    def interpolate_order(lower_order_probs: Column, node: Column) -> Column:
        def smooth(count: Column, backoff_prob: Column) -> Column:
            return (count + node["kinds"] * backoff_prob) / (
                node["total"] + node["kinds"]
            )

        return F.zip_with(node["counts"], lower_order_probs, smooth)

    probs = F.aggregate(
        chain, F.array_repeat(F.lit(1 / SYMBOLS), SYMBOLS), interpolate_order
    )
    return F.transform(
        probs, lambda prob: (1 - UNIFORM_WEIGHT) * prob + UNIFORM_WEIGHT / SYMBOLS
    )
