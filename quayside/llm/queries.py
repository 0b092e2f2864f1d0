"""The operators run over the tables of a folder, each returning one row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bins, brown, lines, packing, personal, quality, sentences, simhash, topk, toxicity, warc, whitening
from quayside.session import new_run_dir
from quayside.sources.tables import read_table


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies each document belongs to (three-word shingles, two bits)."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with the page that holds its payload."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives).where("problem is null")
    page = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).try_cast("bigint")
    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
                          page("refers_to").alias("refers_to"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are ordinary text, by fixed limits and by an isolation forest."""
    judged = quality.quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "path_length")


def run_encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The number and digest of every document's piece ids, and the digest of their decoded text."""
    made = sentences.encode_pieces(read_table(spark, folder, "documents"))
    return made.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    rows = topk.integer_terms(read_table(spark, folder, "embeddings"))
    found = topk.top_matches(rows.where("id % 50 = 0"), rows, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier document holds."""
    cleaned = lines.drop_repeated_lines(read_table(spark, folder, "documents"), removed_col="removed_lines")
    return cleaned.select("doc_id", "removed_lines", "text")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out to measure it."""
    held_out = toxicity.fold("doc_id", 5) == 0
    scored = toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a class model learned from nine tenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = toxicity.fold("doc_id", 10) == 0
    scored = brown.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts by kind, and where each span lies."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, personal.KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)),
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def run_whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest whitened components of every vector."""
    vectors = whitening.integer_vectors(read_table(spark, folder, "embeddings"), 64, 1_000_000)
    made = whitening.whiten(vectors, 16)
    return made.withColumn("deviation", F.col("deviation").cast("bigint")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def run_fill_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few training sequences as possible."""
    pieces = bins.cut_documents(read_table(spark, folder, "documents"))
    return bins.fill_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
