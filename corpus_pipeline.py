"""Prepares a table of documents for training: the stages in ``STAGES``, one after the other.

Each stage takes the session, the documents that the stage before has kept, and the folder
of tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import boilerplate, byte_pairs, language, mixing, near_copies
from mercato.llm.jobs import prepare, vocabulary_lines
from mercato.session import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A source has fewer lines in common than the pages of a site.  Below these limits, passages
# that only copies of a document share would go too.
LINE_SHARE = 0.01   # of a source's documents
LINE_DOCUMENTS = 5  # with the line, at least


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the predicted language; texts that are near to none, are NULL or have no letters, go.

    Repeated rows, and rows without an id or a source, are judged like others.
    """
    prepare(spark)
    found = language.identify(docs, language.learn(docs), keep=("doc_id", "text", "source", "n_chars")).where("accepted")
    return found.withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that more than a hundredth of a source's documents share out of the texts.

    Every row stays; rows without a source are one source, and a NULL text stays NULL.
    """
    prepare(spark)
    cut = boilerplate.remove_boilerplate(
        docs.selectExpr("struct(doc_id, lang) page_id", "source site", "text"), LINE_SHARE, LINE_DOCUMENTS)
    return _with_size(cut.selectExpr("page_id.doc_id", "text", "page_id.lang", "site source"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    NULL and empty texts are copies of nothing and stay.  Rows that repeat an id become one, and
    rows without an id go.
    """
    prepare(spark)
    kept = near_copies.group_near_copies(docs).where("kept").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id"]).join(kept, "doc_id").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source to its target: documents that are taken twice appear twice.

    Expects each id once, as near-duplicate removal leaves them.  NULL and empty texts have no
    words to take and go.
    """
    prepare(spark)
    taken = mixing.mix(docs).where("taken > 0").selectExpr("doc_id", "int(taken / size) times")
    return docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, in the vocabulary's byte-level tokens; NULL has none."""
    prepare(spark)
    return byte_pairs.encode(docs, vocabulary_lines())


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_boilerplate_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read again."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
