"""Jobs over the corpus tables: one function of (spark, data_dir) for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.llm import (bpe, fingerprints, licences, main_text, mixing, near_duplicates, personal_data,
                             ranked_search, repeated_passages, similar_vectors, toxicity, url_filter)
from filingframe.llm.ranked_search import RANKED_DOCUMENTS_SQL
from filingframe.llm.storage import read

REJECTED = 0.7  # toxicity scores from here on count as toxic


def held_out() -> Column:
    """A third of the documents, by a checksum of the id, that no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, bpe.read_ranks())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out third."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = toxicity.score_texts(documents, toxicity.learn_lexicon(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED).cast("int").alias("predicted"), "toxic_terms")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix_sources(documents)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("times")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), width=2, threshold=0.8)


def _spans_text(column: str) -> Column:
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and a digest of what the fixed patterns find."""
    found = personal_data.find_spans(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [F.expr(f"cast(size(filter(pattern_spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans_text("pattern_spans"), 256).alias("base_sha256"),
                        _spans_text("spans").alias("spans"))


URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/"))
LICENCE_PHRASES = (licences.Template("mit", "under the mit license"),
                   licences.Template("apache-2", "apache license version 2"),
                   licences.Template("cc-by-nc", "cc by nc"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its looks."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.train(spark), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "risk")


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, and where the three phrases of the base list stand."""
    found = licences.find_licences(read(spark, data_dir, "documents").select("doc_id", "text"), base=LICENCE_PHRASES)
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")
    found = found.drop("text").withColumn("places", F.flatten("base.places"))
    return found.select("doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        labels("base").alias("base_labels"), labels("base", "licences").alias("labels"),
                        F.coalesce(F.array_max(F.concat("base.likeness", "licences.likeness")), F.lit(0.0)).alias("score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced versions."""
    found = fingerprints.edited_fingerprints(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.length("text").cast("bigint").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.98."""
    return similar_vectors.similar_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeats(documents)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", (F.length("kept") + removed).cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
