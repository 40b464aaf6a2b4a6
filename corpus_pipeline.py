"""Clean a document collection for training and pack it into sequences.

Four stages, each working on what the one before kept: documents of poor quality go, one
document of each group of near duplicates stays, secrets are masked, and the rest is packed into
sequences of token ids.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.ngram_join import near_duplicate_rows
from outbreak_lens.llm.packing import pack_documents
from outbreak_lens.llm.quality import score_quality
from outbreak_lens.llm.secrets import mask_secrets
from outbreak_lens.operators.joins import lookup_join


def _same_row(docs: DataFrame, decided: DataFrame) -> Column:
    """A decision is about a doc_id, which may be NULL, together with the text it was made on."""
    return (docs["doc_id"].cast("long").eqNullSafe(decided["doc_id"])
            & (F.xxhash64(docs["text"]) == decided["text_key"]))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose text scores as good, learnt from the labelled ones.

    Each row is judged by its own text, also where rows share a doc_id or have none; repeated rows
    stay or go together.  An empty table stays empty.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(docs, labels, new_folder(spark, "text-measures"))
    poor = scored.where("predicted = 0").select("doc_id", "text_key")
    return docs.join(poor, _same_row(docs, poor), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group whose five-word shingles agree by 80 percent or more.

    One row of a group stays, also where its rows share a doc_id or have none, and where the same
    row stands repeatedly.  Documents without words are in no group and all stay.
    """
    groups = near_duplicate_rows(docs, width=5, percent=80).where("group_key is not null")
    rows = groups.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = rows.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    decided = lookup_join(rows, first, "group_key").select("doc_id", "text_key", "copies", stays.alias("stays")) \
        .where("not stays or copies > 1").checkpoint()
    repeated = decided.where("stays")
    return (docs.join(decided, _same_row(docs, decided), "left_anti")
            .unionByName(docs.join(repeated, _same_row(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"])))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked; a NULL text stays NULL, repeated rows stay repeated."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of 1024.

    Every row is packed, repeated ones and those without a doc_id too; a NULL text is its closing id.
    """
    return pack_documents(docs, new_folder(spark, "packed"))


STAGES = [("quality", keep_good_text), ("near duplicates", keep_one_of_near_duplicates),
          ("secrets", mask_credentials), ("packing", pack_into_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
