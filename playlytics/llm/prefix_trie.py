"""A trie of how conversations begin, to see what they share and how much that saves.

Conversations are often forks of others: someone goes back to an earlier turn and
continues differently. Such a conversation is the first turns of its base, then
turns of its own. It is never put together here. The fingerprints of the two stored
parts are combined instead, and each turn of a fork refers to the stored turn it is.
Two beginnings are one node where their fingerprints agree; that they are equal is
then checked by the contents of the turns they refer to, node by node from the root.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.turns import AFTER, BASES, BEFORE, CONTENT, PRIME, digest_in_order, ordered_turns, put_after
from playlytics.session import work_dir

#: Stands for "to the end of the conversation".
WHOLE = 2**62
NODE, PARENT = ["node", "node_rest"], ["parent", "parent_rest"]


def _pieces(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Which stored turns each conversation is made of, and what its own ones come after.

    A row for the base's turns up to ``until``, and one for the own turns ``since`` then.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("turns"))
    forks = sizes.join(forks.dropDuplicates(["conv_id"]), "conv_id", "left").select(
        "conv_id", "turns", F.coalesce("base_id", "conv_id").alias("base_id"), F.coalesce("head", F.lit(0)).cast("long").alias("head")
    )
    bases = sizes.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("base_turns"))
    forks = forks.join(bases, "base_id", "left").select(
        "*",
        F.least("head", F.coalesce("base_turns", F.lit(0))).alias("taken"),
        F.least("head", "turns").alias("replaced"),
    )
    for source, place, name in (("base_id", "taken", "base"), ("conv_id", "replaced", "own")):
        at = turns.select(
            F.col("conv_id").alias(source), F.col("place").alias(place), F.struct("path", *AFTER).alias(name)
        )
        forks = forks.join(at, [source, place], "left")

    def known(part: str, name: str):
        return F.coalesce(F.col(f"{part}.{name}"), F.lit(0))

    # Own turns move back by the turns that the base lacks.
    missing = (F.col("head") - F.col("taken")).cast("int")
    factors, sums = [], []
    for base, name in zip(BASES, AFTER, strict=True):
        factor = F.lit(1).cast("long")
        inverse = pow(base, -1, PRIME)
        for bit in range(31):
            power = F.lit(pow(inverse, 1 << bit, PRIME))
            factor = factor * F.when(missing.bitwiseAND(1 << bit) == 0, F.lit(1)).otherwise(power) % PRIME
        factors.append(factor)
        sums.append((known("base", name) + (PRIME - known("own", name)) * factor) % PRIME)
    length = F.col("taken") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))
    forks = forks.select(F.col("conv_id").alias("of"), length.alias("length"), "*", missing.cast("long").alias("missing"))

    def piece(source: str, since, until, turns, path, factors: list, sums: list):
        return F.struct(
            F.col(source).alias("conv_id"),
            since.alias("since"),
            until.alias("until"),
            turns.alias("turns"),
            path.alias("bytes"),
            F.array(*factors).alias("factors"),
            F.array(*sums).alias("sums"),
        )

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    base = piece("base_id", none, F.col("head"), none, none, [one] * len(BASES), [none] * len(BASES))
    back = known("base", "path") - known("own", "path")
    own = piece("conv_id", F.col("head"), F.lit(WHOLE), -F.col("missing"), back, factors, sums)
    return forks.select("of", "length", F.explode(F.array(base, own)).alias("piece")).select("of", "length", "piece.*")


def _beginnings(turns: DataFrame, pieces: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included: its node and the node before."""
    used = turns.join(pieces, "conv_id").filter("place > since and place <= until")
    lanes = range(len(BASES))
    factors, sums = ([F.col(name)[k] for k in lanes] for name in ("factors", "sums"))
    moved = put_after(used, F.col("turns"), F.col("bytes"), factors, sums)

    def packed(names: list[str], as_names: list[str]):
        return (F.col(names[0]) * 2**31 + F.col(names[1])).alias(as_names[0]), F.col(names[2]).alias(as_names[1])

    ends = F.col("place") == F.col("length")
    given = moved.select(
        F.col("of").alias("conv_id"), F.col("place").alias("depth"), "size", "path", *CONTENT,
        *packed(BEFORE, PARENT), *packed(AFTER, NODE), ends.alias("ends"),
    )
    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = pieces.filter(F.col("until") < WHOLE).select(
        F.col("of").alias("conv_id"), *(zero.alias(name) for name in ("depth", "size", "path", *CONTENT)),
        *(null.alias(name) for name in PARENT), *(zero.alias(name) for name in NODE), (F.col("length") == 0).alias("ends"),
    )
    return given.union(empty)


def _nodes(beginnings: DataFrame) -> DataFrame:
    """Equal beginnings as one node each. Different ones with one fingerprint stop the run."""
    checked = ["depth", *CONTENT, *PARENT]
    equal = reduce(and_, [F.min(name).eqNullSafe(F.max(name)) for name in checked])
    return beginnings.groupBy(*NODE).agg(
        F.when(equal, F.min("conv_id"))
        .otherwise(F.raise_error(F.lit("different conversations have one fingerprint: change turns.BASES")).cast("long"))
        .alias("conv_id"),
        F.min("depth").alias("depth"),
        *(F.min(name).alias(name) for name in PARENT),
        F.count("*").alias("n_convs"),
        (F.count_if("ends") == F.count("*")).alias("leaf"),
    )


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has conv_id, turn, role and text; see ``ordered_turns`` for their order
    and for missing values. ``forks`` has conv_id, base_id and head: the first ``head``
    turns of the conversation are replaced by those of its base, or by fewer if the
    base has fewer. Conversations without a row there stay as they are.

    Returns ``conv_id``, the smallest that begins so; ``depth`` in turns; the
    ``parent_conv_id`` of the beginning one turn shorter; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, the beginnings under it (or itself) that nothing
    continues; ``saved_tokens``, the bytes of text under it, its own last turn
    included, that needn't be stored again because conversations share them; and
    ``ends_sha256`` of the ids of conversations that end there, in order, joined by commas.
    """
    spark = turns.sparkSession
    path = work_dir(spark, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    ordered = ordered_turns(turns, f"{path}/turns")
    beginnings = stored(_beginnings(ordered, _pieces(ordered, forks)), "beginnings")
    nodes = stored(_nodes(beginnings), "nodes")

    # What a conversation shares with smaller ones, in bytes, and whether it stands for a leaf.
    first = nodes.select(*NODE, F.col("conv_id").alias("first"), "leaf")
    known = beginnings.join(first, NODE)
    shared = F.max(F.when(F.col("first") < F.col("conv_id"), F.col("path")))
    members = known.groupBy("conv_id").agg(
        F.coalesce(shared, F.lit(0)).alias("shared"),
        F.max((F.col("leaf") & (F.col("first") == F.col("conv_id"))).cast("long")).alias("leaves"),
    )
    above = F.col("path") - F.col("size")
    totals = beginnings.join(stored(members, "members"), "conv_id").groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - above, F.lit(0))).alias("saved_tokens")
    )
    children = nodes.groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    ending = beginnings.filter("ends").select(*NODE, F.col("conv_id").alias("place"), F.col("conv_id").cast("string").alias("text"))
    ends = digest_in_order(ending, NODE, ",", 4096)
    found = nodes.join(parents, PARENT, "left").join(children, NODE, "left").join(totals, NODE).join(ends, NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
