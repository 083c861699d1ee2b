"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns their token ids and places in training sequences.  ``run`` stores every stage's
result in the session's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language, line_dedup, queries, secrets, simhash
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import read_table

LEAST_CERTAINTY = 0.5
LEAST_NEW = 0.2


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words are in no language that the labelled ones show.

    A document may switch languages.  Where none is labelled, every document with letters stays.
    """
    model = language.learn_languages(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = documents.select(F.struct("*").alias("row"), language.language_of(F.col("text"), model).alias("found"))
    sure = (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.certainty") >= LEAST_CERTAINTY)
    return found.where(sure).select("row.*")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that repeat earlier ones, and documents of which that leaves too little.

    A document that stood earlier but for a fifth is a near copy: its changed lines alone would be scraps.
    """
    size = _unused(documents)
    removed = size + "_"
    left = line_dedup.delete_repeated_lines(documents.withColumn(size, F.length("text")), removed_as=removed)
    some = (F.col(removed) == 0) | (F.col("text").rlike(r"\S") & (F.length("text") >= LEAST_NEW * F.col(size)))
    return _measured(left.where(some).select(documents.columns))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that of smallest id, a null one being the last choice."""
    # Ids may be missing, repeat, or name different texts, so a row goes by all that it holds.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*documents.columns).alias("hash"))
    rows = documents.select(row.alias("row"), F.struct("*").alias("all"), "text")
    times = simhash.near_duplicates(rows, key="row").groupBy("row", "component").agg(F.count(F.lit(1)).alias("times"))
    first = F.col("row") == F.col("component")
    others = times.where(~first | (F.col("times") > 1)).select("row", first.alias("first")).checkpoint()
    single = rows.join(others.select("row"), "row", "left_anti").select("all.*")
    # First choices that stand in the table several times are all alike.
    repeated = rows.join(others.where("first").select("row"), "row", "left_semi").select("all.*")
    return single.unionByName(repeated.distinct())


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return _measured(documents.withColumn("text", secrets.redacted(F.col("text"))))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack the token ids into training sequences."""
    return queries.packed(documents)


def _unused(documents: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "_" * (1 + max(map(len, documents.columns)))


def _measured(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
