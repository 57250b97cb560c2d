"""Linear models over hashed features, trained with Spark MLlib.

Each example has a `traits` array of categorical features such as `worker=m4.xlarge`. Feature hashing keeps the
model size fixed regardless of the data, and features not seen in training have zero weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column
from runledger.functions.object_keys import base_name
from runledger.workspace import checkpointed

_NUM_FEATURES = 1 << 16


def make_feature(name: str, *values: ColumnOrName) -> Column:
    """Return a single-element array holding a feature built from one or more values."""
    return F.array(
        F.concat_ws(
            "=", F.lit(name), *(as_column(value).cast("string") for value in values)
        )
    )


def traits(name: str, values: ColumnOrName) -> Column:
    """Return one `name=value` feature per array element, or an empty array if the input is null."""
    return F.coalesce(
        F.transform(values, lambda value: F.concat_ws("=", F.lit(name), value)),
        F.array(),
    )


def script_words(path: Column) -> Column:
    """Tokenize a script's file name into words, which helps the model generalize to unseen scripts."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(base_name(path)), F.lit(r"\p{L}+"), 0), F.array()
    )


def train_and_reload(
    examples: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    priors: list[float],
    shrinkage: float,
    path: str,
) -> PipelineModel:
    """Fit `estimator` on `traits` and `label`, save the model to `path` and return the reloaded model.

    One featureless example is added per label in `priors`, so a model can be fitted even with no training data.
    `shrinkage` is the L2 regularization strength. It is divided by the row count, so it weakens as the data grows.
    """
    prior_examples = examples.sparkSession.range(1).select(
        F.array().alias("traits"), F.explode(F.lit(priors)).alias("label")
    )
    train_df = checkpointed(
        examples.select("traits", "label")
        .unionByName(prior_examples)
        .hint("rebalance", "traits")
    )
    estimator.setRegParam(shrinkage / train_df.count()).setStandardization(
        False
    ).setMaxIter(25)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    Pipeline(stages=[hashing_tf, estimator]).fit(train_df).write().overwrite().save(
        path
    )
    return PipelineModel.load(path)
