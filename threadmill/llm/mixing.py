"""Corpus mixing to target weights by iterative proportional fitting, using DataFrame functions."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.tables import look_up, store, unique_column_name
from threadmill.llm.text import evaluate_once, text_or_empty, word_count
from threadmill.sources.scratch import IterationCheckpointer

# Lowercase keywords for each topic, used for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("licensed under", "license.", "rights reserved", "copyright"),
    "technical": ("password", "api_key", "token", "import "),
    "web": ("http", "www.", "@"),
}

_MAX_WEIGHT = 1e12
_PROBABILITY_EXPR = "least(weight, 1)"
_EXPECTED_TOKENS_EXPR = f"sum({_PROBABILITY_EXPR} * tokens)"
# Tables with at most this many cells are raked in a single partition, with several sweeps per job.
_SMALL_TABLE_CELLS, _SWEEPS_PER_JOB = 100_000, 6


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens over the values of one attribute.

    A value's share is proportional to ``weight * tokens ** exponent``, where ``weight`` comes from
    ``weights`` (falling back to ``default``) and ``tokens`` is its token count in the corpus. At
    exponent 0 the weights alone set the shares; exponents closer to 1 preserve more of the
    original distribution.
    """

    attribute: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("target weights must not be negative")

    def demand(self, value: Column, tokens: Column) -> Column:
        entries = chain.from_iterable(
            (name, float(share)) for name, share in self.weights.items()
        )
        weights = F.create_map(*map(F.lit, entries)).cast("map<string,double>")
        weight = F.coalesce(
            F.try_element_at(weights, value.cast("string")), F.lit(self.default)
        )
        return weight * F.pow(tokens, self.exponent)


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``general`` if none matches."""

    def match_topic(lowercase_text: Column) -> Column:
        matches = (
            F.when(lowercase_text.contains(phrase), topic)
            for topic, phrases in keywords.items()
            for phrase in phrases
        )
        return F.coalesce(*matches, F.lit("general"))

    return evaluate_once(F.lower(text), match_topic)


def tempered_marginals(topic: Column) -> list[Marginal]:
    """Return temperature-scaled targets that smooth source most, then language, then topic."""
    return [
        Marginal(topic, exponent=0.9),
        Marginal(F.col("lang"), exponent=0.7),
        Marginal(F.col("source"), exponent=0.5),
    ]


def mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``token_share`` of the corpus's tokens to match all target ``marginals``.

    Adds ``n_tokens`` (the word count, unless ``tokens`` is given), the calibrated sampling
    ``probability``, and a ``kept`` flag. The random draw depends only on the seed, id and text,
    so it is the same across runs and for duplicate rows.

    Sampling is without replacement: a value with fewer tokens than its target is included in full.
    Null is treated as its own value. Documents without tokens, such as null texts, are never kept.
    """
    draw_col = unique_column_name(docs, "draw")
    with_draw = _with_sampling_draw(
        docs, draw_col, marginals, token_share, tokens, seed
    )
    fields = {
        name: F.col(draw_col)[name] for name in ("n_tokens", "probability", "kept")
    }
    return with_draw.withColumns(fields).drop(draw_col)


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``mix``, preserving the input schema."""
    draw_col = unique_column_name(docs, "draw")
    with_draw = _with_sampling_draw(
        docs, draw_col, marginals, token_share, tokens, seed
    )
    return with_draw.filter(F.col(draw_col)["kept"]).drop(draw_col)


def _with_sampling_draw(
    docs: DataFrame,
    name: str,
    marginals: Sequence[Marginal],
    token_share: float,
    tokens: Column | None,
    seed: int,
) -> DataFrame:
    cell_col, size_col, prob_col = (
        unique_column_name(docs, base) for base in ("cell", "size", "chance")
    )
    tokens = word_count(text_or_empty()) if tokens is None else tokens
    values = (
        marginal.attribute.alias(f"value_{axis}")
        for axis, marginal in enumerate(marginals)
    )
    keyed = docs.withColumns(
        {
            cell_col: F.struct(*values),
            size_col: F.greatest(tokens.cast("long"), F.lit(0)),
            name: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
            / 2**53,
        }
    )
    cells = (
        keyed.groupBy(cell_col)
        .agg(F.sum(size_col))
        .toDF("cell", "tokens")
        .filter("tokens > 0")
    )
    cell_probs = (
        rake(cells, marginals, token_share)
        .select("cell", "probability")
        .toDF(cell_col, prob_col)
    )
    probability = F.when(F.col(size_col) > 0, F.col(prob_col)).otherwise(0.0)
    draw = F.struct(
        F.col(size_col).alias("n_tokens"),
        probability.alias("probability"),
        (F.col(name) < probability).alias("kept"),
    )
    return (
        look_up(keyed, cell_probs, [cell_col], "left")
        .withColumn(name, draw)
        .drop(cell_col, size_col, prob_col)
    )


def rake(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    tolerance: float = 1e-6,
    max_sweeps: int = 150,
) -> DataFrame:
    """Fit a sampling ``probability`` per ``cell`` so that sampled ``tokens`` match the marginals.

    A cell is a struct of ``value_0``, ``value_1`` and so on, one field per marginal. Each sweep
    scales the weights to each marginal in turn; probabilities are the weights capped at 1.
    Fitting converges when a sweep changes no probability by more than ``tolerance``.
    """
    if not marginals or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a marginal and a token share above 0 and at most 1"
        )
    state = store(_with_targets(store(cells), marginals, token_share))
    is_small = state.count() <= _SMALL_TABLE_CELLS
    checkpointer = IterationCheckpointer()
    state = state.withColumn("weight", F.lit(token_share))
    sweeps_per_batch = _SWEEPS_PER_JOB if is_small else 1
    for _ in range(0, max_sweeps, sweeps_per_batch):
        state = state.coalesce(1) if is_small else state
        for axis in [*range(len(marginals))] * sweeps_per_batch:
            state = (
                state if axis else state.withColumn("before", F.expr(_PROBABILITY_EXPR))
            )
            state = (
                _scale_by_window(state, axis)
                if is_small
                else _scale_by_join(checkpointer.store(state), axis)
            )
        state = checkpointer.store(state)
        if state.filter(
            F.expr(f"abs({_PROBABILITY_EXPR} - before)") > tolerance
        ).isEmpty():
            break
    else:
        warnings.warn(
            "the targets conflict, so they are met only approximately", stacklevel=2
        )
    return state.selectExpr(
        "cell", "tokens", f"round({_PROBABILITY_EXPR}, 12) AS probability"
    )


def _with_targets(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> DataFrame:
    """Add ``target_<axis>`` for each marginal: the target token count for the cell's value."""
    token_budget = cells.agg(F.sum("tokens") * token_share).scalar()
    result = cells
    for axis, marginal in enumerate(marginals):
        value = F.col(f"cell.value_{axis}")
        weight = marginal.demand(F.col("value"), F.sum("tokens")).alias("demand")
        target_weights = (
            cells.select(value.alias("value"), "tokens").groupBy("value").agg(weight)
        )
        share = F.try_divide(
            F.col("demand"), target_weights.agg(F.sum("demand")).scalar()
        )
        targets = target_weights.select(
            "value", (share * token_budget).alias(f"target_{axis}")
        )
        result = result.join(targets, value.eqNullSafe(F.col("value"))).drop("value")
    return result


def _scale_by_join(state: DataFrame, axis: int) -> DataFrame:
    """Scale the weights to one marginal without shuffling a value's cells into one partition."""
    keyed = state.withColumn("value", F.struct(f"cell.value_{axis}"))
    totals = store(
        keyed.groupBy("value").agg(F.expr(f"{_EXPECTED_TOKENS_EXPR} AS taken"))
    )
    return _rescale_weights(
        look_up(keyed, totals, ["value"]), axis, F.col("taken")
    ).drop("value", "taken")


def _scale_by_window(state: DataFrame, axis: int) -> DataFrame:
    return _rescale_weights(
        state,
        axis,
        F.expr(_EXPECTED_TOKENS_EXPR).over(Window.partitionBy(f"cell.value_{axis}")),
    )


def _rescale_weights(state: DataFrame, axis: int, taken: Column) -> DataFrame:
    scale = F.coalesce(F.try_divide(F.col(f"target_{axis}"), taken), F.lit(0.0))
    return state.withColumn(
        "weight", F.least(F.col("weight") * scale, F.lit(_MAX_WEIGHT))
    )
