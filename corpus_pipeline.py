"""From raw documents to piece ids for training: each stage takes and returns documents.

A stage is a function of (spark, docs, tables_dir). ``run`` stores what each
returns and reads it again for the next, so a lost executor costs one stage at most.

All but the last stage return the columns they are given, further ones than those of
documents included. Rows without ``doc_id`` and repeated rows are documents like any
others, unless a stage says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm.languages import identify_language, train_languages
from playlytics.llm.line_chunks import remove_repeated_chunks
from playlytics.llm.mixing import flattened_weights, mix_sources, text_by_source
from playlytics.llm.near_duplicates import near_duplicate_groups
from playlytics.llm.pieces import encode_pieces
from playlytics.llm.queries import piece_model, send_small_batches
from playlytics.llm.samples import held_out
from playlytics.session import work_dir
from playlytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents whose text has no letter or is missing; ``lang`` becomes the language found.

    Where no document has both a text and a ``lang`` to learn from, none is known and all go.
    """
    send_small_batches(spark)
    model = train_languages(docs.filter(~held_out(F.col("doc_id"))).withColumn("label", F.col("lang")))
    found = docs.withColumn("lang", identify_language(F.col("text"), model)["lang"])
    return found.filter("lang <> 'und'").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of several lines that an earlier document or line has too; a document with nothing left goes.

    Empty and null texts have nothing left. A row without ``doc_id`` is left as it is.
    """
    cut = remove_repeated_chunks(docs).filter("trim(translate(text, '\n\r\t', '')) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows that share a ``doc_id`` are one document told more than once, of which one
    stays. Rows without ``doc_id`` are compared with nothing and stay.
    """
    send_small_batches(spark)
    groups = near_duplicate_groups(docs).filter("doc_id = group_id").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))) == 1
    kept = docs.join(groups, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("doc"), first.alias("first"))
    return kept.filter("first").select("doc.*").union(docs.filter("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that small sources gain on large ones, in random order.

    A null source is a source of its own; one without any text is left out.
    """
    sizes = text_by_source(docs)
    return mix_sources(docs, flattened_weights(sizes), sizes).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, with the original byte bounds of the pieces and the text they decode to.

    A null text is encoded as an empty one.
    """
    send_small_batches(spark)
    pieces = encode_pieces(F.col("text"), piece_model(), decoded=True)
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
