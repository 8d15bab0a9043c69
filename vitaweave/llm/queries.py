"""Named queries that run each operator with its production settings on the tables in a data directory.

The input tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``, unless a query says otherwise.
Where an operator returns texts, ids or files, its query returns their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_replace, sha2, trim

from vitaweave.llm.bpe import BpeCodec
from vitaweave.llm.corpus import WHITE_SPACE, in_fold
from vitaweave.llm.decontamination import detect_contamination
from vitaweave.llm.hard_negatives import mine_hard_negatives
from vitaweave.llm.infilling import infilling_examples, restore_original_text
from vitaweave.llm.lm_scoring import score_documents
from vitaweave.llm.merge_replay import ReplayCodec
from vitaweave.llm.minhash import Similarity
from vitaweave.llm.near_duplicates import near_duplicate_groups
from vitaweave.llm.quality import evaluate_quality
from vitaweave.llm.substrings import cut_repeats
from vitaweave.llm.token_shards import TokenShards
from vitaweave.llm.tool_calls import format_transcripts
from vitaweave.llm.toxicity import ToxicityModel
from vitaweave.llm.url_lists import classify_captures
from vitaweave.session import new_scratch_folder
from vitaweave.sources.tables import Tables


def logged_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered transcripts from ``conversations``, ``tool_calls`` and ``tool_results``, validated against ``tools``."""
    tables = Tables(spark, data_dir)
    return format_transcripts(
        *(
            tables[name]
            for name in ("conversations", "tool_calls", "tool_results", "tools")
        )
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of ``captures`` against ``url_lists`` as of its fetch time."""
    tables = Tables(spark, data_dir)
    return classify_captures(tables["captures"], tables["url_lists"])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trip_df = BpeCodec(spark).round_trip(Tables(spark, data_dir)["documents"])
    return round_trip_df.select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    tables = Tables(spark, data_dir)
    return detect_contamination(tables["documents"], tables["benchmark"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    tables = Tables(spark, data_dir)
    held_out = in_fold(0)
    model = ToxicityModel.fit(tables["documents"], tables["labels"].filter(~held_out))
    return model.classify(tables["documents"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the quality filter."""
    return evaluate_quality(Tables(spark, data_dir)["documents"])


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's location and checksum."""
    shards = TokenShards.write(
        Tables(spark, data_dir)["documents"], new_scratch_folder(spark), end_id=2
    )
    return shards.documents(crc32("ids").alias("ids_crc32"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word spans and return each document's word counts and a digest of the remaining words."""
    deduplicated_df = cut_repeats(Tables(spark, data_dir)["documents"])
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def attention_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all but a 20% holdout set."""
    return score_documents(Tables(spark, data_dir)["documents"], held_out=in_fold(1))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        Tables(spark, data_dir)["documents"], Similarity(shingle_words=2)
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling format and split points, with digests of the example and the restored text."""
    examples_df = infilling_examples(Tables(spark, data_dir)["documents"])
    restored_text = restore_original_text(col("text"), col("form"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    return examples_df.withColumns(digests).drop("text")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of an anchor's top five positives, using every 50th id as an anchor."""
    return mine_hard_negatives(
        Tables(spark, data_dir)["embeddings"], is_anchor=col("vec_id") % 50 == 0
    )


def merge_replay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with a rank file and return its token count and digests of its ids and decoded bytes."""
    round_trip_df = ReplayCodec(spark).round_trip(Tables(spark, data_dir)["documents"])
    return round_trip_df.select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _normalize_whitespace(column_name: str) -> Column:
    return trim(regexp_replace(column_name, f"{WHITE_SPACE}{{2,}}|[\\x09-\\x0D]", " "))
