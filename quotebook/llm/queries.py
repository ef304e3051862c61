"""The operators applied to whole tables, each reduced to the columns its users compare.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.contamination import contaminated, find_passages
from quotebook.llm.fingerprint import fingerprint_edits
from quotebook.llm.licenses import find_licenses, license_summary
from quotebook.llm.near_duplicates import near_duplicate_classes
from quotebook.llm.packing import pack_documents
from quotebook.llm.page_text import page_texts
from quotebook.llm.personal_data import find_personal_data
from quotebook.llm.phrases import collocations
from quotebook.llm.quality import ACCEPT, fit_quality, is_held_out, score_quality
from quotebook.llm.spelling import spelling_variants
from quotebook.llm.token_counts import count_tokens
from quotebook.llm.token_files import read_token_files, write_token_files
from quotebook.llm.tokens import tokenizer_path
from quotebook.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labelled documents that aren't held out."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_quality(documents, _table(spark, tables_dir, "labels"))
    return score_quality(documents, model, ["doc_id"]).select(
        "row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: counts, places, labels and how strong the evidence is."""
    return license_summary(find_licenses(_table(spark, tables_dir, "documents"), ["doc_id"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates that every document belongs to, named by its smallest id."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def visible_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page, laid out as a reader sees it."""
    return page_texts(_table(spark, tables_dir, "pages"), ["page_id"]).select("row.page_id", "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token-id files and read place, size and checksum of each back from them."""
    folder = new_work_dir(spark, "token-ids")
    files = write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files, folder)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    plain = ["email", "ip", "card", "phone"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(_table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", *map(count, plain), F.sha2(joined(F.filter(spans, lambda s: s.kind.isin(plain))), 256).alias("base_sha256"),
        joined(spans).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2048 tokens."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), ["doc_id"])
    return counts.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, tables_dir, "documents"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its more common form, one word in 97 of each document misspelt on purpose to measure it by."""
    return spelling_variants(_table(spark, tables_dir, "documents"), misspell_every=97)
