"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages
but the last return a subset of their input rows, unmodified and with any extra columns. Every stage
treats null text as an empty string, never truncates text, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from appgauge.llm import plans
from appgauge.llm.byte_bpe import BpeVocabulary, decode_tokens, encode_documents
from appgauge.llm.decontamination import drop_contaminated
from appgauge.llm.documents import materialize_and_clean_shuffle
from appgauge.llm.exact_dedup import drop_exact_duplicates, sha256
from appgauge.llm.simhash import drop_near_duplicates
from appgauge.llm.toxicity import drop_toxic
from appgauge.workspace import release_tables, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a moderation chain fitted on the labelled input.

    Blank and duplicate rows may remain.
    """
    return drop_toxic(
        docs, plans.fit_moderation_chain(spark, sf_dir), plans.REJECTED_CATEGORIES
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group. Keep one row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of its id."""
    return drop_contaminated(docs, plans.load_benchmark_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    vocabulary = BpeVocabulary.load(plans.tokenizer_path(plans.BPE_FILE))
    decoded_digest = sha256(decode_tokens("token_ids", vocabulary))
    return encode_documents(docs, vocabulary).withColumn(
        "decoded_sha256", decoded_digest
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = plans.read_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as scratch_tables:
            previous_docs, docs = docs, materialize_and_clean_shuffle(
                stage(spark, docs, sf_dir)
            )
            scratch_tables.remove(docs)
        release_tables(previous_docs)
    return docs
