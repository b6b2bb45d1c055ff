"""The corpus operators applied to stored tables: each takes (spark, tables_dir) and returns a DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.languages import identify_language, train_languages
from playlytics.llm.line_chunks import remove_repeated_chunks
from playlytics.llm.mixing import flattened_weights, mix_sources, text_by_source
from playlytics.llm.near_duplicates import near_duplicate_groups
from playlytics.llm.pieces import encode_pieces, read_model
from playlytics.llm.quality_model import quality_score, train_quality
from playlytics.llm.quality_rules import COUNTS, base_failed, choose_cutoffs, passes_rules, text_counts
from playlytics.llm.repeated_bytes import remove_repeated_bytes
from playlytics.llm.repeated_words import remove_repeated_words
from playlytics.llm.samples import held_out
from playlytics.llm.toxicity import toxicity_score, train_toxicity
from playlytics.session import work_dir
from playlytics.sources.tables import read_table


def send_small_batches(spark: SparkSession) -> None:
    """Lets Python workers take 1000 rows at a time: a row is a whole text, and Spark's 10,000 can be much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many piece ids its text has, with digests of the ids and of the text they decode to."""
    send_small_batches(spark)
    docs = read_table(spark, tables_dir, "documents")
    pieces = docs.select("doc_id", encode_pieces(F.col("text"), piece_model(), decoded=True).alias("pieces"))
    return pieces.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Documents outside the held-out quarter with their stored label."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label"))
    return docs.join(labels.dropna(), "doc_id").filter(~held_out(F.col("doc_id")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely its text is toxic, and whether that calls for action (0.3 or more)."""
    model = train_toxicity(_labelled(spark, tables_dir, "toxic"))
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the language its text is written in and how sure that is."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_languages(docs.filter(~held_out(F.col("doc_id"))).withColumn("label", F.col("lang")))
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what the quality rules count in its text and whether it is kept."""
    path = work_dir(spark, "text-counts")
    docs = read_table(spark, tables_dir, "documents")
    docs.select("doc_id", "lang", text_counts(F.col("text")).alias("counts")).select(
        "doc_id", "lang", "counts.*"
    ).write.parquet(path)
    counted = spark.read.parquet(path).withColumn("base_failed", base_failed())
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    cutoffs = choose_cutoffs(counted.filter(~F.col("base_failed")).join(labels, "doc_id"), "lang")
    kept = ~F.col("base_failed") & passes_rules(F.col("lang"), cutoffs)
    return counted.select("doc_id", *COUNTS[:5], "base_failed", kept.alias("kept"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely its page is a good one by its text, by what is known of it, and by both."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs, labels=labels)
    scored = docs.select("doc_id", quality_score(model).alias("quality")).select("doc_id", "quality.*")
    return scored.withColumn("kept", F.col("score") >= 0.2)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that small sources gain on large ones, an epoch's worth in all."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = text_by_source(docs)
    return mix_sources(docs, flattened_weights(sizes), sizes)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier document or line already has."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to, named by its smallest id."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of its text repeats 100 bytes or more from earlier on, and a digest of the rest."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 35 or more that stand elsewhere too, and a digest of the others."""
    send_small_batches(spark)
    cut = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
