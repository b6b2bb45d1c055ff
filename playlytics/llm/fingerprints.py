"""Document fingerprints made of what follows common words (SpotSigs), and a search for similar ones.

Common words stand all over running text and say little themselves. Each is an
anchor: it and the next other words form one signature, and a document's fingerprint
is the set of its signatures. Edits elsewhere leave a signature alone. Which words
are common is counted over the corpus. A text with few of them, such as one in a
language that the corpus hardly has, is judged by all its chains of words instead.
"""

import re
from functools import lru_cache
from hashlib import blake2b, sha256
from math import floor, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.session import work_dir

#: How many of the most frequent words are anchors.
ANCHORS = 200
CHAIN_WORDS = 2
#: A text with fewer anchors than one in so many words is judged by all its chains.
WORDS_PER_ANCHOR = 10
LEAST_LIKENESS = 0.05
WORDS = re.compile(r"\w+")


def common_words(docs: DataFrame, most: int = ANCHORS) -> frozenset[str]:
    """The ``most`` words that stand most often in the texts of ``docs``; ties go by the word."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"))).alias("word"))
    counts = words.filter("length(word) < 40").groupBy("word").count()
    return frozenset(row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(most).collect())


@lru_cache(maxsize=8)
def signatures(text: str, anchors: frozenset[str]) -> frozenset[str]:
    """Each anchor with the other words that follow it; the last chains may be shorter.

    The text's beginning is an anchor too. With few anchors, every word starts a chain.
    """
    words = WORDS.findall(text.lower())
    content, found = [], [("", 0)]
    for word in words:
        if word in anchors:
            found.append((word, len(content)))
        else:
            content.append(word)
    if len(found) * WORDS_PER_ANCHOR < len(words):
        return frozenset(" ".join(words[at : at + CHAIN_WORDS + 1]) for at in range(max(1, len(words) - CHAIN_WORDS)))
    return frozenset(" ".join((word, *content[at : at + CHAIN_WORDS])) for word, at in found if at < len(content))


def fingerprint(text: str, anchors: frozenset[str]) -> str:
    """A digest of the signature set; texts without signatures go by their own characters."""
    found = signatures(text, anchors)
    return sha256("\n".join(sorted(found) if found else ["", text]).encode()).hexdigest()


def length_partition(size: int, least: float) -> int:
    """Sets whose partitions differ by two or more are too unequal in size to be alike by ``least``."""
    return floor(log(size) / log(1 / least)) if size else -2


def likeness(one: str, other: str, anchors: frozenset[str], least: float = LEAST_LIKENESS) -> float:
    """Jaccard similarity of two texts' signature sets, or 0 if that is below ``least``.

    Sets are compared only within a length partition or with the next, and only if the
    smaller could fill enough of the larger.
    """
    if one == other:
        return 1.0
    a, b = signatures(one, anchors), signatures(other, anchors)
    if abs(length_partition(len(a), least) - length_partition(len(b), least)) > 1:
        return 0.0
    if not a or not b or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(a & b)
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def compare_fingerprints(anchors: frozenset[str], text: Column, *others: Column) -> Column:
    """The text's ``fingerprint``, and in ``others`` the fingerprint of each other text and its ``likeness``.

    Null texts are empty. Signatures of the last few texts are remembered, so rows
    that name a neighbour's text cost little more than their own.
    """
    kind = pa.list_(pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()}))

    def compare(*columns: pa.Array) -> pa.Array:
        own, compared = [], []
        for text, *rest in zip(*(column.to_pylist() for column in columns), strict=True):
            text = text or ""
            own.append(fingerprint(text, anchors))
            compared.append(
                [{"fingerprint": fingerprint(x or "", anchors), "likeness": likeness(text, x or "", anchors)} for x in rest]
            )
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(compared, kind)], ["fingerprint", "others"])

    return F.arrow_udf(compare, "struct<fingerprint:string,others:array<struct<fingerprint:string,likeness:double>>>")(
        text, *others
    )


def _signature_hashes(anchors: frozenset[str]):
    def hashes(texts: pa.Array) -> pa.Array:
        sets = (signatures(text or "", anchors) for text in texts.to_pylist())
        digests = [[int.from_bytes(blake2b(s.encode(), digest_size=8).digest(), signed=True) for s in found] for found in sets]
        return pa.array(digests, pa.list_(pa.int64()))

    return F.arrow_udf(hashes, "array<long>")


def similar_documents(wanted: DataFrame, docs: DataFrame, anchors: frozenset[str], least: float = 0.5) -> DataFrame:
    """``wanted_id, doc_id, likeness`` of each document that is at least ``least`` like one in ``wanted``.

    Both have doc_id and text. Two sets that are alike enough share one of their
    rarest signatures, so only those are looked up, within a length partition and
    the next. A document isn't compared with itself, nor are texts without
    signatures or rows without ``doc_id``. ``least`` must be over 0 and under 1.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    kinds = [rows.select("doc_id", "text", F.lit(of).alias("of")) for rows, of in ((docs, "docs"), (wanted, "wanted"))]
    hashed = kinds[0].union(kinds[1]).filter("doc_id is not null")
    hashed.select("of", "doc_id", _signature_hashes(anchors)("text").alias("all")).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets").filter("size(all) > 0")
    single = sets.select("of", "doc_id", F.explode("all").alias("signature"))
    single.filter("of = 'docs'").groupBy("signature").count().write.parquet(f"{path}/counts")
    counted = single.join(spark.read.parquet(f"{path}/counts"), "signature", "left")
    rarest = counted.groupBy("of", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "signature"))).alias("ordered")
    )
    size = F.size("ordered")
    rarest = rarest.select(
        "of",
        "doc_id",
        F.floor(F.log(size) / F.log(F.lit(1 / least))).alias("length"),
        F.explode(F.slice("ordered.signature", F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)).alias("signature"),
    )
    rarest.write.parquet(f"{path}/rarest")
    rarest = spark.read.parquet(f"{path}/rarest")
    near = F.explode(F.array(*(F.col("length") + step for step in (-1, 0, 1)))).alias("length")
    asked = rarest.filter("of = 'wanted'").select(F.col("doc_id").alias("wanted_id"), "signature", near)
    pairs = asked.join(rarest.filter("of = 'docs'"), ["signature", "length"]).filter("wanted_id <> doc_id")
    pairs = pairs.select("wanted_id", "doc_id").distinct()
    for name, of in (("wanted_id", "wanted"), ("doc_id", "docs")):
        pairs = pairs.join(sets.filter(F.col("of") == of).select(F.col("doc_id").alias(name), F.col("all").alias(of)), name)
    shared = F.size(F.array_intersect("wanted", "docs"))
    found = shared / (F.size("wanted") + F.size("docs") - shared)
    return pairs.select("wanted_id", "doc_id", found.alias("likeness")).filter(F.col("likeness") >= least)
