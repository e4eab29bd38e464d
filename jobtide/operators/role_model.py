"""A learned classifier of adverts into IT and Non-IT, for adverts whose stored category is missing.

The keyword rules need a known term; the learned model weighs all words of an
advert, so it also judges titles that no rule names.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.classify import classification_text

WORD_PLACES = 1 << 16
ITERATIONS = 40
TEST_FOLD = "obs_id % 5 = 0"


def role_examples(postings: DataFrame) -> DataFrame:
    """(obs_id, words_of, label, test), one row per obs_id; the label is 1 for IT, 0 for Non-IT, else null.

    Of repeated observations the smallest row by label and text counts, labelled ones first.
    """
    category = F.trim("category_primary")
    label = F.when(category == "IT", 1.0).when(category == "Non-IT", 0.0)
    text = F.coalesce(classification_text(postings), F.lit(""))
    first = F.min(F.struct(label.isNull().alias("unlabelled"), label.alias("label"), text.alias("words_of")))
    return (postings.where("obs_id is not null").groupBy("obs_id").agg(first.alias("first"))
            .select("obs_id", "first.words_of", "first.label", F.expr(TEST_FOLD).alias("test")))


def fit_role_model(examples: DataFrame) -> PipelineModel:
    """Logistic regression over hashed words and word pairs of the labelled rows outside the test fold."""
    training = examples.where("label is not null and not test")
    if training.isEmpty():
        raise ValueError("no labelled adverts to learn from")
    return Pipeline(stages=[
        RegexTokenizer(inputCol="words_of", outputCol="words", pattern=r"[^\p{L}\p{N}+#]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="terms", outputCol="features"),
        LogisticRegression(family="binomial", maxIter=ITERATIONS, regParam=0.01),
    ]).fit(training)


def predicted_roles(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """``examples`` with p_it, the probability of IT, and predicted, IT from one half on."""
    chance = F.round(vector_to_array("probability")[1], 6)
    return (model.transform(examples).select("obs_id", "label", "test", chance.alias("p_it"))
            .withColumn("predicted", F.when(F.col("p_it") >= 0.5, "IT").otherwise("Non-IT")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: labelled test adverts, and the share predicted right (null without any)."""
    right = (F.col("predicted") == "IT") == (F.col("label") == 1)
    return (predictions.where("test and label is not null")
            .agg(F.count("*").alias("tested"), F.avg(right.cast("double")).alias("accuracy")))
