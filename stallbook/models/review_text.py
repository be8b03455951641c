"""Predict customer dissatisfaction from review text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame

from stallbook.analytics.aftersales import IS_LOW_SCORE, VALID_SCORE
from stallbook.models import linear

# A token is a word, a symbol such as an emoji, or one character of a script written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)

_HASH_BUCKETS = 2**16


def examples(reviews: DataFrame) -> DataFrame:
    """Build labelled examples from distinct staged reviews with a valid score, date and message."""
    is_valid = f"{VALID_SCORE} AND review_creation_date IS NOT NULL AND review_comment_message <> ''"
    # Upper-casing first normalises letters that have several lower-case forms.
    text = "lower(upper(concat_ws(' ', review_comment_title, review_comment_message)))"
    return (
        reviews.filter(is_valid)
        .distinct()
        .selectExpr("*", f"{IS_LOW_SCORE} unhappy", f"{text} x_text")
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on binary bag-of-words features, normalised for text length."""
    encoders = [
        RegexTokenizer(
            inputCol="x_text", outputCol="words", pattern=_TOKEN_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
    ]
    return linear.fit_logistic_regression(
        train_df, "unhappy", penalty=0.05, encoders=encoders
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of a low review score."""
    return model.transform(df).select(
        *df.columns, linear.positive_probability().alias("risk")
    )
