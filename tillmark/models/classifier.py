"""Binary classifier shared by the propensity and venue models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tillmark.files import Folder, ManagedFolder

_NUM_HASHED_FEATURES = 1 << 14
# Precision of the normal prior on each coefficient. It regularizes rare values and has less effect with more data.
_PRIOR_PRECISION = 10.0


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on hashed features, supporting strings, numbers, nulls and unseen values.

    One example of each class with all-null features acts as a prior, so even empty or
    single-class training data produces a usable model.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias(label_col)
    )
    train_df = examples.select(*feature_cols, label_col).unionByName(
        prior, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol=label_col,
        regParam=_PRIOR_PRECISION / train_df.count(),
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model to a new directory under ``path``, and mark it as current only after the save succeeds."""
    model_dir = ManagedFolder(spark, path, "fit-")
    pointer_dir = Folder(spark, f"{path}/_current")
    model.save(model_dir.path)
    pointer_dir.create_text(
        f"version-{len(pointer_dir.names('version-')) + 1:010d}", model_dir.name
    )


def load_current_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model published under ``path``."""
    pointer_dir = Folder(spark, f"{path}/_current")
    if not (versions := pointer_dir.names("version-")):
        raise FileNotFoundError(f"No model has been published at {path}.")
    return PipelineModel.load(f"{path}/{pointer_dir.read_text(versions[-1])}")


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``, the predicted probability of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def scan_location() -> Column:
    """Strip the store prefix from ``code_name``, so that ``S1-booth`` and ``S2-booth`` share a feature value."""
    return regexp_replace("code_name", r"\A[^-]*-", "")
