"""Corpus operators with production settings, each callable as ``plan(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text). Vocabularies are loaded from the directory in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.llm.byte_bpe import BpeVocabulary, decode_tokens, encode_documents
from appgauge.llm.decontamination import flag_contaminated
from appgauge.llm.exact_dedup import find_exact_duplicates, sha256
from appgauge.llm.language_id import fit_language_identifier, identify_languages
from appgauge.llm.line_dedup import remove_repeated_lines
from appgauge.llm.quality import fit_quality_classifier, score_quality
from appgauge.llm.simhash import find_simhash_groups
from appgauge.llm.substring_dedup import remove_repeated_passages
from appgauge.llm.token_counts import UnigramVocabulary, count_tokens
from appgauge.llm.toxicity import ClassifierChain, fit_chain, score_toxicity

BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
REJECTED_CATEGORIES = ("toxic",)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fit_moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two moderation categories in ``labels``: junk, then toxic."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    return fit_chain(read_table(spark, data_dir), labels, ["junk", "toxic"])


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark passages as completion tasks, splitting each in half into question and answer."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words")
    midpoint = F.ceil(F.array_size("words") / 2).cast("int")
    return (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", words)
        .select(
            "item_id",
            F.concat_ws(" ", F.slice("words", 1, midpoint)).alias("question"),
            F.concat_ws(" ", F.slice("words", midpoint + 1, midpoint)).alias("answer"),
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages; return per-document word counts and a digest of the kept text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha256("kept_text").alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = BpeVocabulary.load(tokenizer_path(BPE_FILE))
    return encode_documents(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        sha256(decode_tokens("token_ids", vocabulary)).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count and log-probability."""
    vocabulary = UnigramVocabulary.load(tokenizer_path(PIECE_FILE))
    return count_tokens(read_table(spark, data_dir), vocabulary)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the id to keep."""
    return find_exact_duplicates(read_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are duplicates or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir)
    classifier = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier, host="source", path="lang")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and degree of overlap."""
    return flag_contaminated(
        read_table(spark, data_dir), load_benchmark_items(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each category in the chain."""
    chain = fit_moderation_chain(spark, data_dir)
    return score_toxicity(read_table(spark, data_dir), chain, REJECTED_CATEGORIES)
