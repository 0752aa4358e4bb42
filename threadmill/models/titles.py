"""Suggest a community from a post's title using naive Bayes.

The model is a table of words and communities and is applied by a join, so neither the vocabulary
nor the set of communities has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.frames import prepare_for_skew_join
from threadmill.functions.values import fold_case_and_accents
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

# Jelinek-Mercer smoothing: the weight of a community's word distribution when interpolated with
# the site-wide one. A word never seen in a community then needs no row in the model.
_COMMUNITY_VOCABULARY_WEIGHT = 0.3

# Minimum ratio of community to site-wide word frequency for a word to count as evidence.
_MIN_LIFT = 1.5


@dataclass(frozen=True)
class TitleModel:
    """Per-community ``evidence`` for each informative ``word``, plus a majority-class fallback."""

    words: DataFrame
    commonest: int | None
    its_prior: float | None


def _explode_distinct_words(title: Column) -> Column:
    words = F.regexp_extract_all(
        fold_case_and_accents(title), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.explode(F.array_distinct(words)).alias("word")


def train(labeled_posts: DataFrame) -> TitleModel:
    """Train the model on posts with a ``title`` and a ``community_id``."""
    post_counts = materialize(labeled_posts.groupBy("community_id").count())
    prior = F.col("count") / post_counts.agg(F.sum("count")).scalar()
    priors = post_counts.select("community_id", prior.alias("prior"))
    occurrences = labeled_posts.select(
        "community_id", _explode_distinct_words(F.col("title"))
    )
    word_counts = materialize(occurrences.groupBy("community_id", "word").count())

    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("word_total"))
    community_totals = word_counts.groupBy("community_id").agg(
        F.sum("count").alias("community_total")
    )
    lift = (
        F.expr("count / community_total / word_total")
        * word_counts.agg(F.sum("count")).scalar()
    )
    evidence = F.log1p(
        F.col("lift")
        * (_COMMUNITY_VOCABULARY_WEIGHT / (1 - _COMMUNITY_VOCABULARY_WEIGHT))
    )
    informative_words = (
        word_counts.join(prepare_for_skew_join(word_totals), "word")
        .join(
            prepare_for_skew_join(community_totals.join(priors, "community_id")),
            "community_id",
        )
        .withColumn("lift", lift)
        .filter(F.col("lift") >= _MIN_LIFT)
        .select("word", "community_id", "prior", evidence.alias("evidence"))
    )
    majority_class = priors.orderBy(F.desc("prior"), "community_id").first() or (
        None,
        None,
    )
    return TitleModel(materialize(informative_words), *majority_class)


def suggest(posts: DataFrame, model: TitleModel) -> DataFrame:
    """Add ``suggested_community_id`` and its ``confidence``, scoring each distinct title once.

    A community with no matching words keeps its prior, so a title with no informative words falls
    back to the most common community, with that community's share of posts as the confidence.
    """
    keyed_posts = posts.withColumn("_title", F.coalesce("title", F.lit("")))
    fallback_id = F.lit(model.commonest).cast("long")
    fallback_prior = F.lit(model.its_prior).cast("double")
    scores = (
        keyed_posts.select("_title")
        .distinct()
        .select("_title", _explode_distinct_words(F.col("_title")))
        .join(model.words, "word")
        .groupBy("_title", "community_id", "prior")
        .agg(F.expr("round(ln(prior) + sum(evidence), 9) AS score"))
    )
    best_score = F.greatest(
        F.max("score").over(Window.partitionBy("_title")), F.log(fallback_prior)
    )
    unmatched_mass = "greatest(1 - sum(prior), 0) * exp(-best)"
    predictions = (
        scores.withColumn("best", best_score)
        .groupBy("_title", "best")
        .agg(
            F.expr(
                "min(community_id) FILTER (WHERE score = best) AS suggested_community_id"
            ),
            F.expr(f"1 / (sum(exp(score - best)) + {unmatched_mass}) AS confidence"),
        )
    )
    scored_posts = keyed_posts.join(
        prepare_for_skew_join(predictions.drop("best")), "_title", "left"
    ).drop("_title")
    defaults = {"suggested_community_id": fallback_id, "confidence": fallback_prior}
    return scored_posts.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def suggest_community(
    spark: SparkSession, source: str, hold_out_every: int = 5
) -> DataFrame:
    """Suggest a community for posts that lack one and for a held-out evaluation set."""
    forum = Dataset.open(spark, source)
    labels = forum.communities.selectExpr("id AS actual_community_id")
    posts = forum.posts.join(
        labels, F.expr("community_id = actual_community_id"), "left"
    )
    is_training = F.expr(
        f"actual_community_id IS NOT NULL AND id % {hold_out_every} != 0"
    )
    return suggest(
        posts.filter(~is_training), train(posts.filter(is_training))
    ).selectExpr(
        "id AS post_id", "actual_community_id", "suggested_community_id", "confidence"
    )
