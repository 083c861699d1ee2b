"""The operators applied to whole corpus tables: each ``(spark, tables_dir)`` -> DataFrame.

Where a result would be long (spans, token ids, kept bytes), a digest stands for it, so
that results of two runs can be compared; the operators return the things themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, html_text, language, lexical_search, line_dedup, line_quality, neighbours, packing, phrases, secrets, simhash, suffix_dedup, url_rules
from reelhouse.sources.tables import read_table

#: Sites judged by hand: host and path, and what holds for them and all below.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LEAST_WORDS = 50
LEAST_CONTENT = 0.5


def _rank_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known form, and where all of them are."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secrets.secrets_in(F.col("text")).alias("found"))
    forms = [form[0] for form in secrets.FORMS]

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, forms),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(forms))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: long enough, not repetitive, and mostly content rather than boilerplate."""
    documents = read_table(spark, tables_dir, "documents")
    model = line_quality.learn_lines(documents, read_table(spark, tables_dir, "labels"))
    judged = documents.select("doc_id", line_quality.quality_of(F.col("text"), model).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= LEAST_CONTENT)).alias("kept"),
        "content_share",
    )


def document_token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by the multilingual byte-level BPE and decoded again."""
    ranks = _rank_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", language.language_of(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by the site rules, else by what their verdicts have in common, else yes."""
    host, path = url_rules.host_of(F.col("url")), url_rules.path_of(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = url_rules.site_rule(F.col("host"), F.col("path"), SITE_RULES)
    by_rule = F.create_map(*(F.lit(x) for pair in SITE_RULES.items() for x in pair))
    judged = pages.withColumn("rule", rule).withColumn("given", F.when(F.col("rule").isNotNull(), by_rule[F.col("rule")]))
    mined = url_rules.mine_rules(judged, verdict="given")
    verdict = F.coalesce("given", url_rules.mined_verdict(F.col("url"), mined), F.lit(url_rules.ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that repeat earlier ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(documents).select("doc_id", F.col("lines_removed").cast("long"), "text")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the stretches of 100 bytes or more that stood earlier."""
    left = suffix_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' token ids in pieces, and the pieces' places in sequences of 2048 tokens."""
    ranks = _rank_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    pieces = documents.select("doc_id", F.explode(packing.token_pieces(F.col("text"), ranks)).alias("p"))
    return packing.pack(pieces.select("doc_id", "p.piece", "p.start", F.col("p.length").cast("long").alias("length"), "p.ids"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences from all documents, with a checksum of each piece's token ids."""
    pieces = packed(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, tables_dir, "pages")
    text = html_text.main_text_of(F.col("html"), html_text.learn_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents whose words match each benchmark item best."""
    documents = read_table(spark, tables_dir, "documents")
    return lexical_search.best_documents(documents, read_table(spark, tables_dir, "benchmark"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 most fixed phrases."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
