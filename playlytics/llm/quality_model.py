"""Page quality from two views that teach each other: the text itself, and what is known about the page.

Each view has its own classifier. In every round each scores all unlabelled
documents and labels some that it is sure of, and the other learns from these as
well. At the end the two are calibrated and combined on labelled documents that
neither learned from.
"""

from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.ftrl import FtrlProximal, probabilities
from playlytics.llm.languages import gram_counts, weighted
from playlytics.llm.samples import bounded_sample, train_in_one_task
from playlytics.llm.text_arrays import slices
from playlytics.session import work_dir

TEXT_BITS, PAGE_BITS = 13, 12
#: How many labelled documents a model learns from at most, and how many of each
#: label a view teaches the other in a round, out of all unlabelled ones.
LABELLED_DOCUMENTS, TAUGHT_DOCUMENTS = 5_000, 150
ROUNDS, EPOCHS, SURE = 3, 2, 0.9
VIEWS = "text", "page"
#: Letters by kind, so that what counts is how a text is written and not which words it has.
SHAPES = np.array(
    [ord("a") if b > 127 or chr(b).islower() else 65 if chr(b).isupper() else 48 if 48 <= b < 58 else b for b in range(256)],
    np.uint32,
)


def _text_features(texts: pa.Array):
    """Yields (features, values) of each text: hashed shapes of two to four bytes."""
    even = np.ones(1 << TEXT_BITS, np.float32)
    for _, data, bounds in slices(texts):
        for features, counts in gram_counts(SHAPES[data], bounds, TEXT_BITS, (2, 3, 4)):
            yield np.append(features, np.int32(0)), np.append(weighted(features, counts, even), np.float32(1))


def _page_features(pages: pa.Array):
    """Yields (features, values) of each page's facts; a missing fact is a fact of its own."""
    for facts in pages.to_pylist():
        named = {crc32(f"{name}={value}".encode()) % ((1 << PAGE_BITS) - 1) + 1 for name, value in facts.items()}
        features = np.array([0, *sorted(named)])
        yield features, np.ones(len(features))


def page_facts() -> Column:
    """What is known about a page besides its words: origin, declared language, and coarse sizes."""
    text = F.coalesce("text", F.lit(""))
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return F.struct(
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        F.floor(F.log2(F.col("n_chars") + 1)).alias("size"),
        F.floor(F.log2(lines)).alias("lines"),
        F.floor(F.log2(F.length(text) / lines + 1)).alias("line_size"),
    )


def _logits(weights: np.ndarray, examples: list) -> np.ndarray:
    return np.array([values @ weights[features] for features, values in examples])


def _train(bits: int, examples: list, labels: dict[int, int]) -> np.ndarray:
    model = FtrlProximal(1 << bits, rate=0.5, l1=0.5, l2=0.1)
    for _ in range(EPOCHS):
        for row, label in labels.items():
            model.learn(*examples[row], label)
    return model.weights()[:, 0]


def _combine(views: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Constant and factor of each view's logit that make the labels likeliest, by Newton's method."""
    columns = np.column_stack([np.ones(len(views)), views])
    factors = np.zeros(columns.shape[1])
    for _ in range(25):
        expected = probabilities((columns @ factors)[:, None])[:, 0]
        slope = columns.T @ (labels - expected) - 0.1 * factors
        curve = (columns * (expected * (1 - expected))[:, None]).T @ columns + 0.1 * np.eye(len(factors))
        factors += np.linalg.solve(curve, slope)
    return factors


def _fit(sample: pa.Table) -> pa.Table:
    """Learns both views, each from the rows that have a label for it, and how to combine them."""
    views = [
        list(_text_features(sample["text"].combine_chunks())),
        list(_page_features(sample["page"].combine_chunks())),
    ]
    labels = {i: label for i, label in enumerate(sample["label"].to_pylist()) if label is not None}
    checked = dict.fromkeys(list(labels)[: len(labels) // 4 + 1])
    weights = []
    for name, bits, view in zip(VIEWS, (TEXT_BITS, PAGE_BITS), views, strict=True):
        taught = {i: label for i, label in enumerate(sample[f"{name}_label"].to_pylist()) if label is not None}
        weights.append(_train(bits, view, {i: label for i, label in (labels | taught).items() if i not in checked}))
    held = np.column_stack([_logits(w, [view[i] for i in checked]) for w, view in zip(weights, views, strict=True)])
    factors = _combine(held, np.array([labels[i] for i in checked]))
    return pa.table({"text": [weights[0]], "page": [weights[1]], "factors": [factors]})


@dataclass
class QualityModel:
    """Feature weights of both views and how their logits combine."""

    text: np.ndarray
    page: np.ndarray
    factors: np.ndarray


def _sure(scores: DataFrame, most: int) -> DataFrame:
    """``id`` of documents that a view is sure of, with its label for the other view to learn.

    Of more than ``most`` such documents a hash chooses: the very surest are much alike.
    """
    found = []
    for view, pupil in (VIEWS, VIEWS[::-1]):
        score = F.col(f"{view}_score")
        for label, sure in ((1, score >= SURE), (0, score <= 1 - SURE)):
            best = scores.filter(sure).orderBy(F.xxhash64("id")).limit(most)
            found.append(best.select("id", *(F.lit(label if name == pupil else None).cast("int").alias(f"{name}_label") for name in VIEWS)))
    return reduce(DataFrame.union, found).groupBy("id").agg(*(F.max(f"{name}_label").alias(f"{name}_label") for name in VIEWS))


def train_quality(
    docs: DataFrame,
    max_labelled: int = LABELLED_DOCUMENTS,
    max_taught: int = TAUGHT_DOCUMENTS,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Learns from documents and their ``label``: 1 good, 0 bad, null unknown.

    ``labels`` has ``doc_id`` and ``label``; without it ``docs`` has a ``label``
    column. Rows that share a ``doc_id`` share the greatest label of any, and rows
    without one aren't learned from. At most about ``max_labelled`` labelled
    documents are used, chosen by a hash of ``doc_id``. All documents are scored in
    each round, and each view teaches the other at most ``max_taught`` good and as
    many bad ones that have no label. Without labels every score is 0.5.

    Labels are joined to ids and scores only, and the few texts to learn from are
    found by broadcast ids, so no text is shuffled but those.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "co-training")
    known = (docs if labels is None else labels).select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    known.join(docs.select("doc_id"), "doc_id", "left_semi").write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")
    labelled = known.count()
    if not labelled:
        return QualityModel(np.zeros(1 << TEXT_BITS), np.zeros(1 << PAGE_BITS), np.zeros(3))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), page_facts().alias("page"))
    none = F.lit(None).cast("int")
    chosen = bounded_sample(known, labelled, max_labelled)  # about max_labelled rows at most
    sample = rows.join(F.broadcast(chosen), "doc_id").select("*", *(none.alias(f"{name}_label") for name in VIEWS))
    schema = "text array<double>, page array<double>, factors array<double>"
    settled = known.select(F.col("doc_id").alias("id"))
    for number in range(ROUNDS):
        model = QualityModel(**{k: np.array(v) for k, v in train_in_one_task(sample, _fit, schema).to_pylist()[0].items()})
        if number == ROUNDS - 1:
            return model
        scores = docs.filter("doc_id is not null").select(F.col("doc_id").alias("id"), quality_score(model).alias("score"))
        scores.select("id", "score.*").write.parquet(f"{path}/scores-{number}")
        unknown = spark.read.parquet(f"{path}/scores-{number}").join(settled, "id", "left_anti")
        _sure(unknown, max_taught).write.parquet(f"{path}/sure-{number}")
        sure = spark.read.parquet(f"{path}/sure-{number}")  # at most four times max_taught rows
        new = rows.join(F.broadcast(sure), F.col("doc_id") == F.col("id")).withColumn("label", none)
        new.select(*sample.columns).write.parquet(f"{path}/taught-{number}")
        settled = settled.union(sure.select("id"))
        sample = sample.union(spark.read.parquet(f"{path}/taught-{number}"))


def quality_score(model: QualityModel) -> Column:
    """A struct of ``text_score``, ``page_score`` and the combined ``score`` that a document is good."""

    def score(texts: pa.Array, pages: pa.Array) -> pa.Array:
        views = np.zeros((len(texts), 2))
        views[:, 0] = _logits(model.text, _text_features(texts))
        views[:, 1] = _logits(model.page, _page_features(pages))
        both = views @ model.factors[1:] + model.factors[0]
        columns = [probabilities(x[:, None])[:, 0] for x in (views[:, 0], views[:, 1], both)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["text_score", "page_score", "score"])

    kind = "struct<text_score:double,page_score:double,score:double>"
    return F.arrow_udf(score, kind)(F.col("text"), page_facts())
