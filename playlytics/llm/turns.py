"""Conversations in order: the place of each turn, and a fingerprint of everything up to it.

The fingerprint of a sequence is a polynomial over digests of its turns, modulo a
prime, for three bases. Such fingerprints compose: that of two sequences in a row
is first + base ** len(first) * second. So a conversation may be spread over many
tasks, each of which starts from nothing, and a sequence that was never stored can
be fingerprinted from the stored parts it is made of.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = 2**31 - 1
BASES = (1103515245, 1664525, 134775813)
BEFORE, AFTER = [[f"{name}{k}" for k in range(len(BASES))] for name in ("before", "after")]
#: The first half of a turn's SHA-256 digest: equal for equal role and text only.
CONTENT = ["content0", "content1"]


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo the prime."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.r_[powers, powers * pow(base, len(powers), PRIME) % PRIME]
    return powers[:count]


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to the same with place, path and fingerprints, counted from the start of this task's part."""
    part = TaskContext.get().partitionId()
    last, place, path, sums, powers = None, 0, 0, [0] * len(BASES), [_powers(base, 1) for base in BASES]
    for batch in batches:
        if not len(batch):
            continue
        ids, size = batch["conv_id"].to_numpy(), batch["size"].to_numpy()
        if ids[0] != last:
            place, path, sums = 0, 0, [0] * len(BASES)
        heads = np.r_[0, np.flatnonzero(ids[1:] != ids[:-1]) + 1]
        of = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(ids)]))
        goes_on = of == 0

        def total(values: np.ndarray, start: int) -> np.ndarray:
            """Running sums within each conversation; the first one goes on from ``start``."""
            sums = np.cumsum(values)
            return sums - (sums - values)[heads][of] + start * goes_on

        places, paths = total(np.ones_like(ids), place), total(size, path)
        digests = np.frombuffer(b"".join(batch["digest"].to_pylist()), np.uint64).reshape(-1, 4)
        before, after = [], []
        for k, base in enumerate(BASES):
            if len(powers[k]) < places.max():
                powers[k] = _powers(base, 2 * int(places.max()))
            terms = (digests[:, k + 1] >> np.uint64(33)).astype(np.int64) * powers[k][places - 1] % PRIME
            after.append(total(terms, sums[k]) % PRIME)
            before.append((after[k] - terms) % PRIME)
        last, place, path, sums = ids[-1], int(places[-1]), int(paths[-1]), [int(values[-1]) for values in after]
        new = [np.full(len(ids), part), places, paths, *digests[:, :2].view(np.int64).T, *before, *after]
        kept = [name for name in batch.schema.names if name != "digest"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in kept), *(pa.array(np.ascontiguousarray(c), pa.int64()) for c in new)],
            [*kept, "part", "place", "path", *CONTENT, *BEFORE, *AFTER],
        )


def put_after(rows: DataFrame, turns: Column, path: Column, factors: list[Column], sums: list[Column]) -> DataFrame:
    """``rows`` as they are after other turns: so many of them, with so many bytes and these fingerprints.

    ``factors`` are the bases to the power of the number of places by which turns move.
    """
    moved = {"place": F.col("place") + turns, "path": F.col("path") + path}
    for names in (BEFORE, AFTER):
        moved |= {n: (F.col(n) * f + s) % PRIME for n, f, s in zip(names, factors, sums, strict=True)}
    return rows.withColumns(moved)


def ordered_turns(turns: DataFrame, path: str, *keep: str) -> DataFrame:
    """Stores ``turns`` under ``path`` in order and returns them with their place, from 1 on, and fingerprints.

    Turns are ordered by ``turn``, missing ones first; those with the same number
    by role and text. A null role or text counts as empty, and turns without
    ``conv_id`` are left out. Of the given columns, ``conv_id`` and those in ``keep`` stay.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")
    )
    rows = known.select(
        "*",
        F.substring("text", 1, 64).alias("opening"),
        F.octet_length("text").cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest"),
    )
    order = ["conv_id", "turn", "role", "opening"]
    rows = rows.select(*dict.fromkeys([*order, *keep, "size", "digest"]))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "digest")
    added = ["part", "place", "path", *CONTENT, *BEFORE, *AFTER]
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "digest"]
    numbered = rows.mapInArrow(_number, ", ".join([*kept, *(f"{name} long" for name in added)]))
    numbered.select("conv_id", *keep, "size", *added).write.parquet(path)
    stored = spark.read.parquet(path)

    # A conversation may go on in the next parts. One row for each part tells where it stood at its end.
    ends = stored.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "path", *AFTER)).alias("end")
    )
    going_on, last = [], None
    for part, first, end in sorted(ends.collect()):
        place, path_bytes, sums = end.place, end.path, [end[name] for name in AFTER]
        if last is not None and last[0] == first:
            factors = [pow(base, last[1], PRIME) for base in BASES]
            going_on.append((part, first, last[1], last[2], *factors, *last[3]))
            if end.conv_id == first:
                place, path_bytes = place + last[1], path_bytes + last[2]
                sums = [(s * f + t) % PRIME for s, f, t in zip(sums, factors, last[3], strict=True)]
        last = end.conv_id, place, path_bytes, sums
    if not going_on:
        return stored.drop("part")
    factors, sums = [[f"{name}{k}" for k in range(len(BASES))] for name in ("factor", "sum")]
    names = ["part", "conv_id", "turns_before", "path_before", *factors, *sums]
    moves = spark.createDataFrame(going_on, ", ".join(f"{name} long" for name in names))
    rows = stored.join(F.broadcast(moves), ["part", "conv_id"], "left")  # at most one row for each part
    none = [F.coalesce(name, F.lit(int(name in factors))) for name in names[2:]]
    return put_after(rows, none[0], none[1], none[2 : 2 + len(BASES)], none[2 + len(BASES) :]).drop(*names[2:], "part")


def digest_in_order(rows: DataFrame, keys: list[str], separator: str, block: int) -> DataFrame:
    """``keys, sha256``: the digest of each key's texts in the order of ``place``, joined by ``separator``.

    Texts are first joined in blocks of ``block`` places. Where a key has several
    blocks, one task reads them in turn, as SHA-256 asks, and holds one batch at a time.
    """
    lines = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda row: row["text"])
    blocks = rows.groupBy(*keys, F.floor(F.col("place") / block).alias("block")).agg(
        F.array_join(lines, separator).alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        for batch in batches:
            done = []
            for *own, text in zip(*(batch[name].to_pylist() for name in [*keys, "text"]), strict=True):
                if own == key:
                    digest.update(separator.encode())
                else:
                    done += [] if key is None else [(*key, digest.hexdigest())]
                    key, digest = own, sha256()
                digest.update(text.encode())
            yield _batch(done, keys)
        yield _batch([] if key is None else [(*key, digest.hexdigest())], keys)

    ordered = blocks.repartition(*keys).sortWithinPartitions(*keys, "block")
    return ordered.mapInArrow(run, ", ".join([*(f"{key} long" for key in keys), "sha256 string"]))


def _batch(rows: list[tuple], keys: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * (len(keys) + 1)
    kinds = [*(pa.int64() for _ in keys), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*keys, "sha256"])
