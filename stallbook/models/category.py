"""Predict a product's category from its listing attributes and package measurements."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from stallbook.models.linear import features
from stallbook.schema import DEFAULT_CATEGORY

HAS_CATEGORY = f"coalesce(category <> '{DEFAULT_CATEGORY}', false)"


def build_examples(dim_product: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product in the dimension with its `category` and features from its staged row.

    Sizes are approximately log-normal. Package dimensions are normalised by the cube root of the
    weight, which makes them nearly independent. Non-positive sizes are treated as missing.
    """
    dimension_exprs = [
        f"ln(product_{dimension}_cm) - ln(product_weight_g) / 3 AS x_{dimension}"
        for dimension in ("length", "height", "width")
    ]
    product_features = products.selectExpr(
        "product_id",
        "ln(product_name_lenght) AS x_name",
        "ln(product_description_lenght) AS x_description",
        "ln(product_photos_qty) AS x_photos",
        "ln(product_weight_g) AS x_weight",
        *dimension_exprs,
    )
    product_labels = dim_product.selectExpr(
        "product_id", "product_category_name AS category"
    )
    return product_labels.join(product_features, "product_id")


def fit(training: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes on rows with a known category. With none, the model predicts null."""
    training = training.filter(HAS_CATEGORY)
    feature_cols = features(training)
    row_count, *means = training.agg(count("*"), *map(avg, feature_cols)).first()
    if not row_count:
        fallback_sql = (
            "SELECT *, CAST(NULL AS string) AS suggested_category FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=fallback_sql)])

    imputed_cols = [f"filled_{name}" for name in feature_cols]
    impute_exprs = [
        f"nvl({name}, {mean or 0}D) AS filled_{name}"
        for name, mean in zip(feature_cols, means)
    ]
    imputer = SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=imputed_cols, outputCol="features")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    encoded = PipelineModel([imputer, assembler, indexer]).transform(training)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
    )
    return PipelineModel(
        [
            imputer,
            assembler,
            NaiveBayes(modelType="gaussian").fit(encoded),
            label_decoder,
        ]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `suggested_category`, chosen from the categories seen during training."""
    return model.transform(df).select(*df.columns, "suggested_category")
