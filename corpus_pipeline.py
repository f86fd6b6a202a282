"""A pipeline that turns raw documents into token ids for training.

Every stage takes the session, the documents that the stage before it kept, and the data folder, and
returns a table; all but the last return the columns of ``documents``. ``run`` writes each stage's table
to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import byte_bpe, mixing, near_copies, personal_data, quality
from pitlane.llm.tables import read, whole_text
from pitlane.session import cut_lineage, job_dir


#: A Python worker of the encoding stage remembers so many words; workers keep what earlier stages left them.
ENCODER_WORDS = 150_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Missing and empty texts are scored as empty ones. Rows that repeat share their fate. Without a labelled
    document all rows stay.
    """
    model = quality.learn(docs, read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, "_quality_score").where("_quality_score >= 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of copies and near copies, the one with the smallest id.

    Ids may be missing, repeated or shared by different texts, so rows go by a hash of id and text. Rows
    with equal ids and texts are copies. Missing, empty and blank texts are copies of each other.
    """
    row = F.xxhash64("doc_id", whole_text()).alias("_row")
    classes = near_copies.near_copies(docs.select(row.alias("doc_id"), "text"))
    classes = classes.groupBy("doc_id", "class_id").agg(F.count("*").alias("_times")).withColumnRenamed("doc_id", "_row")
    ids = docs.select("doc_id", row).distinct()
    first = F.min_by(F.struct("_row", "_times"), F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("kept")
    kept = cut_lineage(ids.join(classes, "_row").groupBy("class_id").agg(first).select("kept.*"))
    rows = docs.withColumn("_row", row)
    once, repeated = (rows.join(kept.where(which), "_row") for which in ("_times = 1", "_times > 1"))
    return once.unionByName(repeated.dropDuplicates(["_row"])).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Rows without a text get an empty one; no row is dropped."""
    redacted = personal_data.redact(docs, personal_data.learn(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources' texts by their target weights; a row is a part of a document.

    Documents without words have no part. A missing source is a source.
    """
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their number for every text; a missing or empty text has none."""
    encoded = byte_bpe.encode(docs, byte_bpe.multilingual_ranks(), ["doc_id"], most_words=ENCODER_WORDS)
    return encoded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table, each written and read again."""
    docs, folder = read(spark, sf_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
