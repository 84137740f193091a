"""From raw documents to packed training sequences.

Five stages: identify languages and drop documents that are in none, drop toxic ones, keep one
document of each group of near-duplicates, mask personal data, and pack the rest into token
sequences. Each stage takes (spark, docs, tables_dir) and works on all that the one before kept; its
result is written as Parquet and read again, so a lost executor never repeats an earlier stage. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import sanitise
from fareline.llm.flat import limit_batches
from fareline.llm.language import fit_languages, predict_language
from fareline.llm.neardup import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.queries import tokenizer_file
from fareline.llm.toxicity import fit_toxicity, toxicity
from fareline.operators.joins import bounded_broadcast
from fareline.storage import fresh_location, table_path


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language, and state the language of those that state none.

    The classifier learns from the documents that state theirs. It rejects null texts and texts without
    a letter. Its score rejects none, because clean short texts score as low as random letters. Where no
    document states a language, none is filled in.
    """
    limit_batches(spark)
    language = predict_language(F.col("text"), fit_languages(docs))["lang_pred"]
    found = docs.select(F.struct("*").alias("row"), language.alias("language")).where(
        "not language <=> 'und'")
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "language")).alias("row")) \
        .select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null texts stay."""
    limit_batches(spark)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), fit_toxicity(docs, labels))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group: that with the smallest doc_id, or any if none has one.

    Rows are told apart by a key of their own, so a doc_id may be missing or repeated. The keyed rows
    are written first, because a key worked out again could fall to another row.
    """
    limit_batches(spark)
    folder = fresh_location(spark, "pipeline-keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")) \
        .write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("key"), "component_id").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = (keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component_id")
            .agg(first.alias("first")).select("first.key"))
    extra = groups.select("key").join(kept, "key", "left_anti").checkpoint()
    return keyed.join(bounded_broadcast(extra), "key", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind; updates n_chars."""
    # The other columns travel as one, so none can clash with those that the search adds.
    found = sanitise.find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    clean = found.select("row", sanitise.masked(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    limit_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identify_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_location(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
