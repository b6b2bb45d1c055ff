"""Language identification by sparse multinomial regression on weighted character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.ftrl import FtrlProximal, probabilities
from playlytics.llm.samples import sample_by_label, train_in_one_task
from playlytics.llm.text_arrays import slices

UNKNOWN = "und"
FEATURE_BITS = 15
LENGTHS = (1, 2, 3)
#: Documents learned from at most, shared out evenly among the languages.
TRAINING_DOCUMENTS, EPOCHS = 4_000, 4
NO_LETTER = np.array([chr(b).isalpha() for b in range(128)]) == 0


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts and the bounds of each row among them; ASCII other than letters reads as a space."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
    codes[NO_LETTER[np.minimum(codes, 127)] & (codes < 128)] = 32
    return codes, np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[bounds]


def gram_counts(codes: np.ndarray, bounds: np.ndarray, bits: int, lengths: tuple[int, ...] = LENGTHS):
    """Yields (features, counts) of the hashed n-grams of each row, given as 32-bit codes."""
    grams = []
    for length in lengths:
        code = np.full(max(0, len(codes) - length + 1), length, np.uint32)
        for k in range(length):
            code = (code ^ codes[k : k + len(code)]) * np.uint32(2654435761)
            code ^= code >> np.uint32(15)
        grams.append((code >> np.uint32(32 - bits)).astype(np.int32))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.concatenate([g[start : max(start, end - n + 1)] for n, g in zip(lengths, grams, strict=True)])
        counts = np.bincount(own, minlength=1 << bits)
        features = np.flatnonzero(counts)
        yield features.astype(np.int32), counts[features].astype(np.float32)


@dataclass
class LanguageModel:
    """Learned languages, the weight of each feature for each, and the temperature that calibrates them."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


def weighted(features: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length."""
    values = (1 + np.log(counts)) * rarity[features]
    return values / np.float32(max(np.sqrt(values @ values), 1e-9))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels likeliest."""
    tried = np.geomspace(0.05, 20, 60)
    chosen = np.arange(len(labels)), labels
    losses = [-np.log(probabilities(logits / t)[chosen] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def _fit(sample: pa.Table) -> pa.Table:
    labels = sample["label"].combine_chunks().dictionary_encode()
    names, labels = labels.dictionary.to_pylist(), labels.indices.to_numpy()
    rows = [
        grams
        for _, data, bounds in slices(pc.utf8_lower(sample["text"]).combine_chunks())
        for grams in gram_counts(*characters(data, bounds), FEATURE_BITS)
    ]
    seen = np.zeros(1 << FEATURE_BITS)
    for features, _ in rows:
        seen[features] += 1
    rarity = (np.log((1 + len(rows)) / (1 + seen)) + 0.1).astype(np.float32)
    for k, (features, counts) in enumerate(rows):
        rows[k] = features, weighted(features, counts, rarity)
    model = FtrlProximal(1 << FEATURE_BITS, max(2, len(names)), rate=2.0, l1=0.02, l2=0.01)
    checked = max(1, len(rows) // 5)
    targets = np.eye(model.sums.shape[1])
    for _ in range(EPOCHS):
        for (features, values), label in zip(rows[checked:], labels[checked:], strict=True):
            model.learn(features, values, targets[label])
    weights = model.weights()
    logits = np.array([values @ weights[features] for features, values in rows[:checked]])
    return pa.table(
        {
            "languages": [names],
            "rarity": [rarity],
            "weights": [weights.astype(np.float32).ravel()],
            "temperature": [_temperature(logits, labels[:checked])],
        }
    )


def train_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns languages from rows of ``doc_id, text, label``; rows lacking text or label are passed over.

    At most about ``max_documents`` rows are used, as many of each language where
    there are enough, chosen by a hash of ``doc_id``; so a language is learned
    however rare it is. A fifth of the rows calibrates the scores. Without any
    labelled row the model knows no language.
    """
    known = labelled.select("doc_id", "text", "label").dropna(subset=["text", "label"])
    sample = sample_by_label(known, max_documents)
    schema = "languages array<string>, rarity array<float>, weights array<float>, temperature double"
    learned = train_in_one_task(sample, _fit, schema).to_pylist()
    if not learned:
        return LanguageModel([], np.zeros(1 << FEATURE_BITS), np.zeros((1 << FEATURE_BITS, 2)), 1.0)
    row = learned[0]
    weights = np.array(row["weights"], np.float32).reshape(1 << FEATURE_BITS, -1)
    return LanguageModel(row["languages"], np.array(row["rarity"], np.float32), weights, row["temperature"])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, the likeliest learned language, and ``score``, its calibrated probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text where the model knows no language.
    """

    def identify(texts: pa.Array) -> pa.Array:
        logits = np.zeros((len(texts), model.weights.shape[1]))
        for first, data, bounds in slices(pc.utf8_lower(texts)):
            for row, (features, counts) in enumerate(gram_counts(*characters(data, bounds), FEATURE_BITS), first):
                logits[row] = weighted(features, counts, model.rarity) @ model.weights[features]
        scores = probabilities(logits / model.temperature)[:, : len(model.languages)]
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        best = pa.array(scores.argmax(axis=1)) if model.languages else pa.nulls(len(texts), pa.int64())
        lang = pc.if_else(readable, pa.array(model.languages, pa.string()).take(best), UNKNOWN)
        lang = pc.fill_null(lang, UNKNOWN)
        top = scores.max(axis=1, initial=0.0)
        return pa.StructArray.from_arrays([lang, pc.if_else(readable, pa.array(top), 0.0)], ["lang", "score"])

    # Were it deterministic, Spark would copy it into each filter on its result, and so look at every text again.
    return F.arrow_udf(identify, "struct<lang:string,score:double>").asNondeterministic()(text)
