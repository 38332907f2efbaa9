"""Learned views of the posts: language identification and topic clusters.

Both are Spark ML pipelines, so feature extraction, training and scoring
run as distributed jobs; only model parameters (bounded by the feature
space and the number of classes or topics) live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import clean_text, words
from feedyard.operators.lineage import checkpointed
from feedyard.operators.ordering import top_k_per_group
from feedyard.operators.stopwords import explode_kept_words
from feedyard.plans.common import stop_words
from feedyard.plans.posts import _current

LANGUAGES = ["en", "es", "fr", "de", "pt", "ja"]
NGRAM_FEATURES = 1 << 18
TOPIC_FEATURES = 1 << 16


def _with_chars(df: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), F.lower(F.col("full_text")), F.lit(" "))
    return df.withColumn("_chars", F.split(padded, ""))


def language_pipeline() -> Pipeline:
    """Character trigrams, hashed term counts and multinomial naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
        NGram(n=3, inputCol="_chars", outputCol="_grams"),
        HashingTF(numFeatures=NGRAM_FEATURES, inputCol="_grams", outputCol="features"),
        NaiveBayes(smoothing=0.5, modelType="multinomial"),
    ])


def language_training_rows(spark: SparkSession, root: str) -> DataFrame:
    posts = _current(spark, root, "full_text", "lang")
    return _with_chars(posts.where(F.col("lang").isin(LANGUAGES)
                                   & (F.length("full_text") > 0)).select("id_str", "full_text",
                                                                         "lang"))


def train_language_model(training: DataFrame) -> PipelineModel:
    return language_pipeline().fit(training)


def predict_languages(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(id_str, predicted, score) for posts with text."""
    scored = model.transform(_with_chars(posts))
    labels = model.stages[0].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return named.transform(scored).select(
        "id_str", "predicted", F.array_max(vector_to_array("probability")).alias("score"))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Label posts whose language code is 'und' with one of six languages."""
    model = train_language_model(language_training_rows(spark, root))
    unknown = _current(spark, root, "full_text", "lang").where((F.col("lang") == "und")
                                          & (F.length("full_text") > 0))
    return predict_languages(model, unknown.select("id_str", "full_text"))


def held_out_language_accuracy(spark: SparkSession, root: str, seed: int = 11) -> float:
    """Accuracy on a random fifth of the labelled posts, trained on the rest."""
    rows = language_training_rows(spark, root)
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    predicted = predict_languages(train_language_model(train), test)
    joined = predicted.join(test.select("id_str", "lang"), "id_str")
    stats = joined.agg(F.avg((F.col("predicted") == F.col("lang")).cast("double"))).first()
    return float(stats[0])


def post_topic_clusters(spark: SparkSession, root: str, topics: int = 8, terms: int = 8,
                        seed: int = 7) -> DataFrame:
    """Posts grouped into topics by an LDA model over their kept words.

    One row per current post with words: id_str, topic (0-based), weight (the
    post's share of that topic) and the topic's top terms: the words that are
    frequent in its posts and rare in others.  All words of all posts take part,
    as hashed counts, so the model's size doesn't grow with the vocabulary.
    """
    posts = _current(spark, root, "full_text").where(F.col("full_text").isNotNull())
    kept = explode_kept_words(posts, words(clean_text(F.col("full_text"))),
                              stop_words(spark, root), ["id_str"])
    docs = kept.groupBy("id_str").agg(F.collect_list("word").alias("words"))
    lda = LDA(k=topics, maxIter=10, optimizer="online", subsamplingRate=1.0, seed=seed)
    # Every step of the fit reads all posts again, so they are prepared before it.
    docs = HashingTF(numFeatures=TOPIC_FEATURES, inputCol="words", outputCol="features") \
        .transform(docs).checkpoint()
    share = vector_to_array("topicDistribution").alias("d")
    best = checkpointed(lda.fit(docs).transform(docs).select("words", "id_str", share).select(
        "id_str", "words", F.array_max("d").alias("weight"),
        (F.array_position("d", F.array_max("d")) - 1).cast("int").alias("topic")))
    uses = best.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").count()
    total = uses.groupBy("word").agg(F.sum("count").alias("total"))
    weighed = uses.join(total, "word").withColumn(
        "score", F.col("count") * F.col("count") / F.col("total"))
    top = top_k_per_group(weighed, ["topic"], terms, [F.desc("score"), F.asc("word")])
    named = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))
                                     .getField("word").alias("terms"))
    return best.join(named, "topic").select("id_str", "topic", "weight", "terms")
