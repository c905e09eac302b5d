"""Batch serving: answer every stored inference request with the model for its type.

Each model is fitted once from the tables (reviews for the text
classifiers, train_rows for the binary classifier and the regression,
signal_vectors for the image and audio forests, kb_files for retrieval, the
lexicon for translation, entities and zero-shot labels, review word
transitions for generation and mask filling). Every request then gets one
row: ``request_id, model_type, status, answer`` where ``answer`` is a JSON
text whose shape depends on the type, and ``status`` is ``ok``,
``invalid`` (a wrong-width vector, blank text or no candidate labels) or
``no_answer`` (a valid request the model has nothing for, such as an unseen
word before ``[MASK]``) or ``unknown_type``. A vector request with some
rejected inputs is ``invalid`` but keeps the answers of its good inputs
(null in a rejected input's place).

Requests never pass through the driver: each type's answers are computed
by joins and aggregations keyed on ``request_id``, and the only per-request
collections are the request's own inputs, passages or entities.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.text import is_blank
from prepflow.operators import models
from prepflow.operators import text_models as tm
from prepflow.plans import modeling, text
from prepflow.plans.datasets import request_inputs
from prepflow.session import read_table

# Input widths of the vector model types.
VECTOR_WIDTHS = {"binary-classification": 2, "regression": 3, "image-classification": 64,
                 "audio-classification": 13}
# Text classifier label per text type: topic for the generic and topic types, sentiment for sentiment.
TEXT_LABELS = {"nlp": "topic", "text-classification": "topic", "sentiment-analysis": "sentiment"}
# Signal kind of the forest that answers each vector type.
SIGNAL_KINDS = {"image-classification": "image", "audio-classification": "audio"}
# Classes the binary classifier is trained on.
BINARY_CLASSES = ("0", "1")


def _per_request(parts: DataFrame, struct_cols: list[str], as_list: bool, order_col: str | None = None) -> DataFrame:
    """One JSON answer per request: an object, or a list ordered by ``order_col``."""
    value = F.struct(*[F.col(c) for c in struct_cols])
    if not as_list:
        return parts.select("request_id", F.to_json(value).alias("answer"))
    keyed = F.struct(F.col(order_col).alias("_k"), value.alias("_v"))
    grouped = parts.groupBy("request_id").agg(F.array_sort(F.collect_list(keyed)).alias("_l"))
    return grouped.select("request_id", F.to_json(F.transform("_l", lambda x: x["_v"])).alias("answer"))


def _vector_inputs(inputs: DataFrame, model_type: str) -> DataFrame:
    return inputs.where((F.col("model_type") == model_type) & F.col("valid")).select("request_id", "pos", "vector")


def _vector_answers(inputs: DataFrame, model_type: str, scored: DataFrame, cols: list[str]) -> DataFrame:
    """Per request, the list of per-input results in input order (null for a rejected input)."""
    every = inputs.where(F.col("model_type") == model_type).select("request_id", "pos", "valid")
    joined = every.join(scored, ["request_id", "pos"], "left").where(F.col("pos").isNotNull())
    value = F.when(F.col("valid"), F.struct(*[F.col(c) for c in cols]))
    grouped = joined.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), value.alias("_v")))).alias("_l"))
    return grouped.select("request_id", F.to_json(F.transform("_l", lambda x: x["_v"])).alias("answer"))


def _as_columns(df: DataFrame, width: int) -> DataFrame:
    return df.select("*", *[F.col("vector")[i].alias(f"x{i + 1}") for i in range(width)])


def _binary_answers(spark: SparkSession, tables_dir: str, inputs: DataFrame) -> DataFrame:
    cols = modeling.FEATURES[:VECTOR_WIDTHS["binary-classification"]]
    rows = modeling.class_rows(read_table(spark, tables_dir, "train_rows"))
    first, others = BINARY_CLASSES  # the lowest class against all others
    train = rows.withColumn("label", F.when(F.col("label") == first, first).otherwise(others))
    model = models.fit_classifier(train, cols, models.logistic(train.count(), binary=True))
    todo = _as_columns(_vector_inputs(inputs, "binary-classification"), len(cols))
    scored = model.transform(todo).select("request_id", "pos", F.col("prediction").alias("label"),
                                          F.array_max(vector_to_array("probability")).alias("probability"))
    return _vector_answers(inputs, "binary-classification", scored, ["label", "probability"])


def _regression_answers(spark: SparkSession, tables_dir: str, inputs: DataFrame) -> DataFrame:
    cols = modeling.FEATURES[:VECTOR_WIDTHS["regression"]]
    train = modeling.numeric_rows(read_table(spark, tables_dir, "train_rows"))
    model = models.regression_pipeline(cols, models.least_squares()).fit(train)
    todo = _as_columns(_vector_inputs(inputs, "regression"), len(cols))
    scored = model.transform(todo).select("request_id", "pos", F.col("prediction").alias("value"))
    return _vector_answers(inputs, "regression", scored, ["value"])


def _signal_answers(spark: SparkSession, tables_dir: str, inputs: DataFrame, model_type: str) -> DataFrame:
    kind = SIGNAL_KINDS[model_type]
    model = modeling.fit_vector_forest(read_table(spark, tables_dir, "signal_vectors"), kind,
                                       VECTOR_WIDTHS[model_type])
    todo = _vector_inputs(inputs, model_type).withColumn("features", array_to_vector("vector"))
    scored = model.transform(todo).select("request_id", "pos", F.col("prediction").alias("label"))
    return _vector_answers(inputs, model_type, scored, ["label"])


def _text_class_answers(spark: SparkSession, tables_dir: str, requests: DataFrame) -> list[DataFrame]:
    reviews = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    out = []
    for label in sorted(set(TEXT_LABELS.values())):
        types = [t for t, lab in TEXT_LABELS.items() if lab == label]
        model = text.fit_text_classifier(reviews.where(F.col(label).isNotNull()), "text", label)
        todo = requests.where(F.col("model_type").isin(*types) & F.col("text").isNotNull() & ~is_blank("text"))
        scored = text.classify_texts(model, todo.select("request_id", "text"), "text")
        out.append(_per_request(scored.select("request_id", F.col("predicted").alias("label"), "probability"),
                                ["label", "probability"], as_list=False))
    return out


def _summary_answers(requests: DataFrame) -> DataFrame:
    docs = requests.where((F.col("model_type") == "summarization") & F.col("text").isNotNull()
                          & ~is_blank("text")).select("request_id", "text")
    return _per_request(tm.extractive_summaries(docs, "request_id", "text", 3), ["summary"], as_list=False)


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, model_type, status, answer`` for every request of the requests table."""
    requests = read_table(spark, tables_dir, "requests")
    inputs = request_inputs(requests, VECTOR_WIDTHS)
    parts = [
        _binary_answers(spark, tables_dir, inputs),
        _regression_answers(spark, tables_dir, inputs),
        *[_signal_answers(spark, tables_dir, inputs, t) for t in SIGNAL_KINDS],
        *_text_class_answers(spark, tables_dir, requests),
        _summary_answers(requests),
        _per_request(text.generated_continuations(spark, tables_dir), ["continuation", "steps"], as_list=False),
        _per_request(text.filled_masks(spark, tables_dir).where(F.col("token").isNotNull()),
                     ["token", "probability"], as_list=False),
        _per_request(text.kb_answers(spark, tables_dir), ["rank", "doc_path", "chunk_index", "score"],
                     as_list=True, order_col="rank"),
        _per_request(text.zero_shot_labels(spark, tables_dir).where(F.col("label").isNotNull()),
                     ["label", "score"], as_list=False),
        _per_request(text.translations(spark, tables_dir), ["text"], as_list=False),
        _per_request(text.request_entities(spark, tables_dir), ["start", "entity", "type"],
                     as_list=True, order_col="start"),
    ]
    answers = parts[0]
    for part in parts[1:]:
        answers = answers.unionByName(part)
    flags = inputs.groupBy("request_id").agg(F.bool_and("valid").alias("valid"))
    known = F.col("model_type").isin(*VECTOR_WIDTHS, *TEXT_LABELS, "summarization", "text-generation",
                                     "fill-mask", "question-answering", "zero-shot-classification",
                                     "translation", "token-classification-ner")
    out = requests.select("request_id", "model_type").join(flags, "request_id", "left") \
        .join(answers, "request_id", "left")
    status = (F.when(~known | F.col("model_type").isNull(), "unknown_type")
              .when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid")
              .when(F.col("answer").isNull(), "no_answer")
              .otherwise("ok"))
    return out.select("request_id", "model_type", status.alias("status"),
                      F.when(status != "unknown_type", F.col("answer")).alias("answer"))
