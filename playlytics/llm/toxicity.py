"""Toxicity scores by logistic regression over hashed words, word pairs and skip-pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.ftrl import FtrlProximal, probabilities
from playlytics.llm.samples import bounded_sample, train_in_one_task
from playlytics.llm.text_arrays import chains, slices, words

FEATURE_BITS = 20
#: Word offsets of a feature: the word, its pair with the next word, and with the one after that.
CHAINS = ((0,), (0, 1), (0, 2))
TRAINING_DOCUMENTS, EPOCHS = 12_000, 6
#: A feature that fewer documents of the sample have is left out; it could only be learned by heart.
LEAST_DOCUMENTS = 6


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, row) of every word chain; feature 0 is left for the constant term."""
    hashes, rows = words(data, bounds)
    found = [chains(hashes + np.uint64(k), rows, offsets) for k, offsets in enumerate(CHAINS)]
    index = np.concatenate([h >> np.uint64(64 - FEATURE_BITS) for h, _ in found]).astype(np.int64)
    return np.maximum(index, 1), rows[np.concatenate([starts for _, starts in found])]


def _fit(sample: pa.Table) -> pa.Table:
    labels = sample["label"].to_numpy()
    examples = []
    for _, data, bounds in slices(pc.utf8_lower(sample["text"]).combine_chunks()):
        index, rows = _features(data, bounds)
        pairs = np.unique(rows << FEATURE_BITS | index)
        ends = np.searchsorted(pairs, np.arange(1, len(bounds)) << FEATURE_BITS)
        for found in np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), ends[:-1]):
            examples.append(np.append(np.int32(0), found))
    common = np.bincount(np.concatenate(examples), minlength=1 << FEATURE_BITS) >= LEAST_DOCUMENTS
    common[0] = True
    examples = [index[common[index]] for index in examples]
    model = FtrlProximal(1 << FEATURE_BITS, rate=1.0, l1=10.0, l2=0.1)
    for _ in range(EPOCHS):
        for index, label in zip(examples, labels, strict=True):
            model.learn(index, np.ones(len(index)), label)
    weights = model.weights()[:, 0]
    kept = np.flatnonzero(weights)
    return pa.table({"feature": kept.astype(np.int32), "weight": weights[kept].astype(np.float32)})


def train_toxicity(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> pa.Table:
    """Learns toxicity from rows of ``doc_id, text, label`` (0 or 1): the non-zero weights by feature.

    At most about ``max_documents`` rows are used, chosen by a hash of
    ``doc_id``; rows without a label are passed over. There are at most 2^20
    weights of 8 bytes, whatever the size of the corpus.
    """
    known = labelled.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int")).dropna(
        subset=["label"]
    )
    sample = bounded_sample(known, known.count(), max_documents)
    return train_in_one_task(sample, _fit, "feature int, weight float")


def toxicity_score(text: Column, model: pa.Table) -> Column:
    """Probability that a text is toxic; a null text is scored as an empty one.

    A word chain counts once however often it occurs.
    """
    features, learned = model["feature"].to_numpy(), model["weight"].to_numpy()

    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[features] = learned
        logits = np.full(len(texts), weights[0], np.float64)
        for first, data, bounds in slices(pc.utf8_lower(texts)):
            index, rows = _features(data, bounds)
            telling = weights[index] != 0
            pairs = np.unique(rows[telling] << FEATURE_BITS | index[telling])
            found = weights[pairs & ((1 << FEATURE_BITS) - 1)]
            sums = np.bincount(pairs >> FEATURE_BITS, found, minlength=len(bounds) - 1)
            logits[first : first + len(sums)] += sums
        return pa.array(probabilities(logits[:, None])[:, 0])

    return F.arrow_udf(score, "double")(text)
