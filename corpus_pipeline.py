"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns where each piece of a document goes in the training sequences. Between
stages the documents are written as Parquet below the shared folder, so a lost executor costs no
more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.minhash import near_duplicates
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality_classifier import fit_quality_model, score_quality
from rowtide.llm.secrets import redact, scan_secrets
from rowtide.llm.toxicity import fit_toxicity_model, score_toxicity
from rowtide.sources.storage import materialize, new_work_dir
from rowtide.sources.tables import read_table

# Documents that share this part of their shingles or more are near copies.
NEAR_PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    weights = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, weights, score="_score").where("_score >= 0.5").select(docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, score="_score").where("_score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and all documents without copies.

    Ids may be missing or repeated, so a document is known by its id and text together. Rows equal
    in both are one document; of a group, the smallest id is kept, and a missing one only if no
    other has an id.
    """
    document = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_document", document)
    found = near_duplicates(keyed.select("_document", "text"), key="_document", percent=NEAR_PERCENT)
    rows = found.groupBy("_document").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    special = materialize(rows.where("NOT kept OR n > 1"))
    out = keyed.join(special, "_document", "left_anti")
    repeated = special.where("kept").select("_document")
    if not repeated.isEmpty():
        out = out.unionByName(keyed.join(repeated, "_document", "left_semi").dropDuplicates(["_document"]))
    return out.select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; ``n_chars`` follows where a text has changed."""
    found = scan_secrets(docs, keep_text=True).withColumn("_clean", redact(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("_clean")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns({"text": F.col("_clean"), "n_chars": n_chars}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
