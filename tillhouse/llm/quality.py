"""Quality filtering by weak supervision.

Requiring every rule to pass would drop good documents that fail just one. Instead, each rule votes
or abstains. A label model estimates each rule's accuracy from how the rules agree across the
corpus, then combines the weighted votes into the probability that a document is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.documents import unwrap_documents
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tillhouse.llm.text_measures import TEXT_METRICS, compute_text_metrics
from tillhouse.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The model is fitted on distinct vote patterns, of which there are at most 3**MAX_RULES.
MAX_RULES = 13


@dataclass(frozen=True)
class QualityRule:
    """Votes ``GOOD`` if the ratio of two metrics is within the ``usual`` range and ``BAD`` if it is
    outside the ``tolerable`` range. Abstains otherwise, including when the ratio is null.
    """

    name: str
    count: str
    per: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = try_divide(self.count, self.per)
        return (
            when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", (3, 10), (2, 14)),
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.05), (0, 0.15)),
    QualityRule("alphanumerics", "n_alphanumerics", "word_chars", (0.9, 1), (0.8, 1)),
    QualityRule("lettered_words", "n_lettered_words", "n_words", (0.9, 1), (0.75, 1)),
    QualityRule("plain_words", "n_plain_words", "n_words", (0.8, 1), (0.65, 1)),
    QualityRule("function_words", "n_function_words", "n_words", (0.12, 1), (0.05, 1)),
    QualityRule("capitals", "n_capitals", "n_letters", (0, 0.2), (0, 0.4)),
    QualityRule("exclamations", "n_exclamations", "n_words", (0, 0.05), (0, 0.25)),
    QualityRule("sentences", "n_sentence_ends", "n_words", (0.02, 0.3), (0.005, 0.6)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    QualityRule("stutters", "n_stutters", "n_words", (0, 0.07), (0, 0.2)),
    QualityRule("vocabulary", "n_distinct_words", "n_words", (0.5, 1), (0.25, 1)),
)


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in ``metrics_df``.

    Documents with identical metrics are counted once, so duplicates do not bias the model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_counts = (
        metrics_df.groupBy(array(*(rule.vote() for rule in rules)).alias("votes"))
        .agg(count_distinct(xxhash64(*TEXT_METRICS)))
        .collect()
    )
    matrix = np.array(sorted([*votes, count] for votes, count in vote_counts)).reshape(
        -1, len(rules) + 1
    )
    return LabelModel.fit(matrix[:, :-1], matrix[:, -1])


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``doc_id``, text metrics and quality result for each row.

    ``base_failed`` flags texts with fewer than ten words, or with over 20% of their words in
    repeated 5-grams. Other texts are marked ``kept`` if ``quality``, the posterior probability of
    being good, is at least ``threshold``. ``objections`` lists the rules that voted ``BAD``.

    Null and empty texts have no words and fail. Null ids and duplicate rows are preserved, long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    metrics_df = materialize(
        _with_text_metrics(docs).select("doc.doc_id", *TEXT_METRICS)
    )
    failed_rules = array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
    scored_df = _with_verdicts(metrics_df, rules, threshold)
    return scored_df.withColumn("objections", array_compact(failed_rules))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged.

    Text metrics are computed twice: once to fit the model and once for scoring. Joining stored
    results back to the documents instead would shuffle the whole corpus.
    """
    return unwrap_documents(
        _with_verdicts(_with_text_metrics(docs), rules, threshold).where("kept")
    )


def _with_text_metrics(docs: DataFrame) -> DataFrame:
    df = docs.select(
        struct("*").alias("doc"), compute_text_metrics(docs).alias("measures")
    )
    return df.select("doc", "measures.*")


def _with_verdicts(
    metrics_df: DataFrame, rules: Sequence[QualityRule], threshold: float
) -> DataFrame:
    quality = fit_label_model(metrics_df, rules).posterior(
        [rule.vote() for rule in rules]
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = metrics_df.withColumns({"base_failed": base_failed, "quality": quality})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
