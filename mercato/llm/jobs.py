"""Runnable jobs over a folder of tables: each takes a session and ``<root>/<table>.parquet``."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (boilerplate, byte_pairs, centroids, credentials, language, mixing, near_copies, nearest, quality,
                         repeats, rules, whitening)
from mercato.llm.tables import stored
from mercato.session import ensure_checkpoint_dir, ship_package

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def prepare(spark: SparkSession) -> None:
    """Executors get this package, and a session without a shared folder gets one for this machine."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="mercato-"))
    ship_package(spark)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def vocabulary_lines(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and fingerprint of each document's tokens, and of the bytes they decode to."""
    lines = vocabulary_lines()
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, root, "documents"), lines), lines)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known forms and the places of all."""
    def listed(spans: F.Column) -> F.Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return credentials.scan(_table(spark, root, "documents")).select(
        "doc_id", *map(count, credentials.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of them."""
    docs = _table(spark, root, "documents")
    found = language.identify(docs, language.learn(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents")
    model = quality.learn(docs, _table(spark, root, "labels").where(~_held_out()))
    return quality.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of each web page without the lines that a tenth of its host's pages share."""
    pages = _table(spark, root, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", r"^[^/]*//([^/:?#]*)", 1)).alias("site"),
        boilerplate.html_lines(F.col("html")).alias("text"))
    return boilerplate.remove_boilerplate(stored(pages))  # the text is read twice


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(_table(spark, root, "documents"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    return rules.judge(_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same pairs of neighbouring words."""
    return near_copies.group_near_copies(_table(spark, root, "documents"), shingle_words=2)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    # Rounding makes numbers of NaN and infinity, so their vectors go first.
    vectors = nearest.usable(_table(spark, root, "embeddings")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x).cast("double")).alias("embedding"))
    found = nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat an earlier passage of 20 words, and a fingerprint of the rest."""
    return repeats.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector in the 32 main directions of all, with variance 1 in each, and how exact that is.

    The numbers are first turned into whole ones, far from zero, so that sums are exact.
    """
    finite = whitening.usable(_table(spark, root, "embeddings"))
    # Spark may compute this before it drops the other vectors, and infinity would overflow.
    whole = finite.select("vec_id", F.transform("embedding", lambda c: F.when(
        F.abs(c) < float("inf"), F.floor(64 * c.cast("double")) + F.lit(1000000).cast("long"))).alias("embedding"))
    model = whitening.learn(whole)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = whitening.whiten(whole, model)
    sums = F.array(*map(F.lit, model.sums))
    apart = F.zip_with("embedding", sums, lambda x, total: (x * model.count - total) * (x * model.count - total))
    share = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return found.select(
        "vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(share, F.col("pos")).alias("explained"),
        F.lit(whitening.identity_error(found)).alias("identity_error"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the vectors around 40 centroids after five rounds, with their inertia."""
    vectors = _table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    vectors = nearest.usable(vectors.where(F.size("embedding") == 64)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x)).alias("embedding"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = [row["embedding"] for row in vectors.orderBy(order, "vec_id").limit(40).collect()]
    found, final = centroids.cluster(vectors, first, rounds=5)
    found = found.checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each centroid
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    prints = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in final.tolist()])
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.get(prints, F.col("cluster")).alias("centroid_sha256"))
