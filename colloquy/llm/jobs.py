"""Jobs that run the operators over a folder of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy.llm import audit, fingerprints, labelled, markov, mixing, pieces, quality, repeats, search, shards, simhash, spelling, toxicity, webpages
from colloquy.session import prepare
from colloquy.sources.tables import table_path


# Rows handed to Python at once: documents can be long, and workers share an executor's memory.
BATCH_ROWS = 1000


def session(spark: SparkSession) -> SparkSession:
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return session(spark).read.parquet(table_path(tables_dir, name))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homomorphic fingerprints of all documents, of their edited texts, and their likeness."""
    return fingerprints.with_edits(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = tokenizer_model(tokenizer_dir)
    coded = table(spark, tables_dir, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    coded = coded.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("decoded"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shards.assign(table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


# Labelled documents of each class that a classifier is fitted on.
LABELLED_PER_CLASS = 3000


def _taught(spark: SparkSession, docs: DataFrame, tables_dir: str, label: str, parts: int, held: int) -> tuple[DataFrame, float | None]:
    """A bounded training sample without the held-out part, and the share of label 1 outside that part."""
    known = table(spark, tables_dir, "labels").where(labelled.remainder("doc_id", parts) != held)
    share = known.agg(F.avg(F.col(label))).first()[0]
    return labelled.sample(docs, known, label, LABELLED_PER_CLASS), share


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Network:
    return quality.fit(*_taught(spark, table(spark, tables_dir, "documents"), tables_dir, "quality", 4, 2))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    network = quality_model(spark, tables_dir)
    scored = table(spark, tables_dir, "documents").select("doc_id", (labelled.remainder("doc_id", 4) == 2).alias("held_out"), quality.score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    sample, share = _taught(spark, docs, tables_dir, "toxic", 5, 0)
    model = toxicity.fit(sample, toxic_share=share)
    scored = docs.select("doc_id", (labelled.remainder("doc_id", 5) == 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = webpages.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document whose id is divisible by 20, the ten documents of all that BM25 ranks highest for its text."""
    docs = table(spark, tables_dir, "documents")
    return search.top_k(docs, docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text"), 10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur again, as a digest."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source's documents, in every order."""
    return audit.filter_interactions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the more frequent words that they may be misspellings of."""
    return spelling.variants(table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a hidden Markov model; a seventh of the ids is held out from learning."""
    held = labelled.remainder("doc_id", 7) == 2
    scored = markov.score(table(spark, tables_dir, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


# Shares of the training mix by language, and labelled documents that teach telling them apart.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
LABELLED_FOR_LANGUAGE = 4000


def _languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``text`` and ``domain`` (its language) of a bounded sample of the reviewed documents."""
    ids = table(spark, tables_dir, "labels").where("doc_id is not null").select(F.col("doc_id").alias("_labelled")).distinct()
    ids = ids.orderBy(F.xxhash64("_labelled")).limit(LABELLED_FOR_LANGUAGE)
    docs = table(spark, tables_dir, "documents")
    return docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_labelled")).select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of every document in a mix with target shares of languages."""
    found = mixing.mixing_rates(table(spark, tables_dir, "documents"), _languages(spark, tables_dir), LANGUAGE_TARGETS)
    return found.select("doc_id", "n_tokens", *[F.col("shares")[d].alias(f"share_{d}") for d in LANGUAGE_TARGETS], "rate", "copies")


# Stages of the corpus pipeline. Each takes the documents that the one before kept.


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = docs.withColumn("_score", quality.score(F.col("text"), quality_model(spark, tables_dir)))
    return scored.where("_score >= 0.7").drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    session(spark)
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur again, and their new lengths.

    A character of which only a part is left is replaced by U+FFFD. Documents
    without any text left stay, empty.
    """
    session(spark)
    found = repeats.remove_repeats(docs)
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of rare languages repeated until the languages have their target shares."""
    return mixing.mix(docs, _languages(spark, tables_dir), LANGUAGE_TARGETS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    session(spark)
    model = tokenizer_model()
    coded = docs.withColumn("ids", pieces.encode(F.col("text"), model))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), pieces.decode(F.col("ids"), model).alias("text"))
