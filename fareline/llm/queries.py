"""Jobs that apply the operators to the whole tables of a folder.

Each takes (spark, tables_dir). Tokenizer files are looked up in the folder named by the
environment variable TOKENIZER_DIR, which must be the same on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import sanitise, warc
from fareline.llm.bpe import decode_ids, encode_text
from fareline.llm.exact_search import exact_top_k
from fareline.llm.flat import limit_batches
from fareline.llm.forest_search import nearest
from fareline.llm.hard_negatives import hard_negatives
from fareline.llm.language import fit_languages, predict_language
from fareline.llm.learning import is_held_out
from fareline.llm.manifest import prove_rows, row_digest
from fareline.llm.neardup import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.resampling import resample
from fareline.llm.style_tree import extract_main_text
from fareline.llm.toxicity import fit_toxicity, toxicity
from fareline.storage import fresh_location, table_path


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, found approximately."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled good, as many as the labels call good.

    All documents labelled good describe the target; all documents are counted, weighed and take
    part in the draw.
    """
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    return resample(_table(spark, tables_dir, "documents"), labels.where("quality = 1"), share)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, rewrite the archives with a member per record, and read them back."""
    streams, members = (fresh_location(spark, f"warc-{kind}") for kind in ("streams", "members"))
    warc.write_archives(_table(spark, tables_dir, "pages"), streams)
    warc.normalise_archives(spark, streams, members)
    index = fresh_location(spark, "warc-index")
    warc.index_archives(spark, members).write.parquet(index)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")

    return spark.read.parquet(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "file", "offset", "length")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text to token ids and decode them again, with digests of both."""
    ids = _table(spark, tables_dir, "documents").select(
        "doc_id", encode_text(F.col("text"), tokenizer_file()).alias("ids"))
    return ids.withColumn("decoded", decode_ids(F.col("ids"), tokenizer_file())).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state it."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~is_held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and digests of the spans."""
    found = sanitise.find_personal_data(
        _table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", sanitise.kind_name(span), span["start"], span["end"])), ",")

    def count(kind: int) -> Column:
        # A function of two parameters would receive the position in the array as its second one.
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    term = sanitise.KINDS.index("term")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(sanitise.KINDS[:term])]
    base = F.filter("spans", lambda span: span["kind"] != term)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth vector.

    Every seventh vector first moves on to the next label, so that labels do not follow from the
    vectors alone.
    """
    label = F.col("label")
    rows = _table(spark, tables_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label))
    return hard_negatives(rows, F.col("id") % 100 == 0)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against a digest tree after half of them lost their line breaks.

    The half is chosen by a checksum of doc_id. Documents without a line break stay as they were and
    are verified all the same.
    """
    columns = {name: name for name in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", row_digest(**columns).alias("leaf"),
        row_digest(**(columns | {"text": text})).alias("today"))
    return prove_rows(rows, "source", "doc_id", "leaf", "today").drop("source", "today")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
