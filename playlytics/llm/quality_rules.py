"""Quality rules whose cutoffs limit, with known confidence, how many good documents they reject."""

from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.text_arrays import chains, hash_spans, prefix_sums, repeats, slices, spans

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
SYMBOLS = np.isin(np.arange(256), list(b"[#*$%&|<>]"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
CHARACTERS = ~np.isin(np.arange(256), range(128, 192)) & ~SPACES
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Each measure is a share that bad pages tend to have more of: (counted, out of).
MEASURES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
#: Cutoffs tried for each measure, from the most lenient to the strictest.
CUTOFFS = tuple(round(float(c), 3) for c in np.geomspace(3.0, 0.02, 40))


def _per_row(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(members)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def _counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    sums, size = prefix_sums(data), len(bounds) - 1
    starts, ends, rows = spans(data, bounds, ~SPACES)
    windows, first = chains(hash_spans(data, sums, starts, ends), rows, (0, 1, 2))
    first = first[repeats(windows, rows[first])[0]]
    repeated = np.zeros(len(rows), bool)
    for k in range(3):
        repeated[first + k] = True
    line_starts, line_ends, line_rows = spans(data, bounds, np.arange(256) != 10)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[worded], line_ends[worded], line_rows[worded]
    again = repeats(hash_spans(data, sums, line_starts, line_ends), line_rows)[1]
    return [
        np.bincount(rows, minlength=size),
        _per_row(CHARACTERS[data], bounds),
        _per_row(SYMBOLS[data], bounds),
        np.bincount(line_rows[again], minlength=size),
        np.bincount(rows[repeated], minlength=size),
        np.bincount(line_rows, minlength=size),
        _per_row(CAPITALS[data], bounds),
    ]


def text_counts(text: Column) -> Column:
    """A struct of what the rules go by; a null text has no words.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    of all three-word windows found twice or more.
    """

    def count(texts: pa.Array) -> pa.Array:
        parts = [_counts(data, bounds) for _, data, bounds in slices(texts)]
        columns = [np.concatenate([np.empty(0, np.int64), *(p[k] for p in parts)]) for k in range(len(COUNTS))]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(COUNTS))

    return F.arrow_udf(count, f"struct<{','.join(f'{name}:long' for name in COUNTS)}>")(text)


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def measure(name: str) -> Column:
    """A measure's value; 0 where there is nothing to take a share of."""
    counted, total = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(counted), F.col(total)), F.lit(0.0))


def at_most(successes: int, trials: int, rate: float) -> float:
    """Exact binomial probability of at most ``successes`` in ``trials``, each with probability ``rate``."""
    terms = (
        lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) + k * log(rate) + (trials - k) * log1p(-rate)
        for k in range(successes + 1)
    )
    return min(1.0, sum(map(exp, terms)))


@dataclass(frozen=True)
class Risk:
    """At most ``rejected`` of a stratum's good documents are lost, with probability ``1 - error`` for all strata."""

    rejected: float = 0.02
    error: float = 0.05


def choose_cutoffs(labelled: DataFrame, stratum: str, risk: Risk = Risk()) -> list[tuple[str | None, str, float]]:
    """(stratum, measure, cutoff) of each rule that the labelled rows allow.

    ``labelled`` has the counted columns, ``stratum`` and ``label`` (1 good, 0
    bad). Within a stratum and measure the cutoffs are tested from the most
    lenient on, and the last before the first that fails is taken; such a fixed
    order needs no correction. The allowed error is shared out over all strata
    and measures, and the allowed loss over the measures. A rule that doesn't
    reject bad documents at least three times as often as good ones is left out.
    Only counts for each stratum, measure and cutoff leave the executors.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), measure(name).alias("value")) for name in MEASURES))
    rows = labelled.dropna(subset=["label"]).select(F.col(stratum).alias("stratum"), "label", F.inline(values))
    over = [F.count_if(F.col("value") > cutoff).alias(f"over_{k}") for k, cutoff in enumerate(CUTOFFS)]
    found = rows.groupBy("stratum", "measure", "label").agg(F.count("*").alias("rows"), *over).collect()
    counts = {(r["stratum"], r["measure"], r["label"]): r for r in found}
    groups = sorted({(s, m) for s, m, _ in counts}, key=str)
    allowed = risk.rejected / len(MEASURES)
    chosen = []
    for group in groups:
        good, bad = counts.get((*group, 1)), counts.get((*group, 0))
        if good is None or bad is None:
            continue
        best = None
        for k, cutoff in enumerate(CUTOFFS):
            if at_most(good[f"over_{k}"], good["rows"], allowed) > risk.error / len(groups):
                break
            if bad[f"over_{k}"] * good["rows"] > 3 * good[f"over_{k}"] * bad["rows"]:
                best = cutoff
        if best is not None:
            chosen.append((*group, best))
    return chosen


def passes_rules(stratum: Column, cutoffs: list[tuple[str | None, str, float]]) -> Column:
    """Whether no measure is over its stratum's cutoff; a stratum without cutoffs passes."""
    failed = [stratum.eqNullSafe(F.lit(s)) & (measure(name) > cutoff) for s, name, cutoff in cutoffs]
    result = F.lit(True)
    for condition in failed:
        result = result & ~condition
    return result
