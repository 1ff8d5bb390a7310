"""Suggesting merchant tags for untagged card transactions.

Spark's own complement naive Bayes classifier over the words of a description.
Words are runs of letters or digits of the upper-cased text; a long word also counts
under its first letters, so that ``QUILLMARKBURRITO`` shares evidence with
``QUILLMARK``.  The classifier weighs how rarely the *other* merchants use a word,
which keeps merchants with few rows from losing to those with many.

Scoring needs no shuffle: the model is a table of words by merchants, at most
``most_words`` by ``most_labels``, that every task holds.  A description without any
word seen in training gets no suggestion.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_key
from ledgerlens.operators.partitioning import spread
from ledgerlens.sources.storage import cut_lineage

STEMS = (5, 8)


def description_words(text: str | Column = "description") -> Column:
    """Distinct words of the upper-cased text and the beginnings of long ones."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.upper(t), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))
    stems = [_stems(words, n) for n in STEMS]
    return F.coalesce(F.array_distinct(F.concat(words, *stems)), F.array().cast("array<string>"))


def _stems(words: Column, letters: int) -> Column:
    long = F.filter(words, lambda w: F.length(w) >= letters)
    return F.transform(long, lambda w: F.concat(w.substr(1, letters), F.lit("~")))


def held_out(txn_id: str = "txn_id") -> Column:
    """Rows kept out of training: the MD5 hex digest of the id's decimal text ends in '0'."""
    return F.md5(F.col(txn_id).cast("string")).endswith("0")


def fit(card: DataFrame, most_words: int = 1 << 24, most_labels: int = 10_000) -> PipelineModel | None:
    """Train on tagged rows that are not held out; None without any such row.

    Labels are trimmed, upper-cased tags.  Words of a single row are left out; all
    others are used, and more than ``most_words`` of them are an error, because dropping
    the rarest would cost rare merchants their words.  The words are saved once,
    because each part of the model reads them.
    """
    tagged = card.where(F.col("primary_merchant").isNotNull() & ~held_out()).select("description", "primary_merchant")
    training = cut_lineage(
        spread(tagged).select(merchant_key("primary_merchant").alias("label"), description_words().alias("words"))
    )
    labels = training.select("label").distinct().limit(most_labels + 1).count()
    if labels > most_labels:
        raise ValueError(f"more than {most_labels} merchants: raise most_labels")
    if not labels:
        return None
    repeated = training.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1")
    words = repeated.limit(most_words + 1).count()
    if words > most_words:
        raise ValueError(f"more than {most_words} different words: raise most_words")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="class", handleInvalid="keep"),
            CountVectorizer(inputCol="words", outputCol="features", vocabSize=max(words, 1), minDF=2, binary=True),
            NaiveBayes(labelCol="class", modelType="complement", smoothing=0.1),
        ]
    ).fit(training)


def apply_model(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``rows`` with ``suggested_merchant``, null where no word was seen in training."""
    if model is None:
        return rows.withColumn("suggested_merchant", F.lit(None).cast("string"))
    indexer, vectorizer, classifier = model.stages
    scored = classifier.transform(vectorizer.transform(spread(rows).withColumn("words", description_words())))
    nothing = classifier.predictRaw(Vectors.sparse(classifier.numFeatures, {})).toArray().tolist()
    known = vector_to_array("rawPrediction") != F.array(*map(F.lit, nothing))
    label = F.get(F.array(*map(F.lit, indexer.labels)), F.col("prediction").cast("int"))
    return scored.withColumn("suggested_merchant", F.when(known, label)).select(*rows.columns, "suggested_merchant")


def suggest_merchant_tags(card: DataFrame) -> DataFrame:
    """One row per untagged card row (repeats kept): ``txn_id``, ``description``, ``suggested_merchant``."""
    untagged = card.where(F.col("primary_merchant").isNull()).select("txn_id", "description")
    return apply_model(untagged, fit(card))


def holdout_suggestions(card: DataFrame) -> DataFrame:
    """Held-out tagged rows with their ``label`` and the model's ``suggested_merchant``."""
    holdout = card.where(F.col("primary_merchant").isNotNull() & held_out()).select(
        "txn_id", "description", merchant_key("primary_merchant").alias("label")
    )
    return apply_model(holdout, fit(card)).select("txn_id", "label", "suggested_merchant")


def suggestion_quality(holdout: DataFrame) -> DataFrame:
    """Share of held-out rows whose suggestion equals the label, and share with any suggestion."""
    return holdout.agg(
        (F.count_if(F.col("suggested_merchant") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
        (F.count_if(F.col("suggested_merchant").isNotNull()) / F.count(F.lit(1))).alias("coverage"),
        F.count(F.lit(1)).alias("rows"),
    )
