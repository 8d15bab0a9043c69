"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last return the ``documents`` columns plus any extra input columns.
Every stage processes texts without truncation, treats each row as a separate document regardless of
its id, and returns an empty DataFrame for empty input. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from vitaweave.llm.bpe import BpeCodec
from vitaweave.llm.decontamination import decontaminate
from vitaweave.llm.near_duplicates import drop_near_duplicates
from vitaweave.llm.substrings import remove_repeats
from vitaweave.llm.toxicity import ToxicityModel
from vitaweave.session import build_session, new_scratch_folder
from vitaweave.sources.tables import Tables


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``data_dir``.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and a score of exactly 0.5 is toxic.
    """
    tables = Tables(spark, data_dir)
    return ToxicityModel.fit(tables["documents"], tables["labels"]).drop_toxic(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates that share 80% of their five-word shingles.

    Texts with no words are always kept. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of passages of 20 or more words, and drop documents left empty.

    Null, empty and shorter texts are kept, even in duplicate rows. Longer duplicate rows are reduced to one.
    A hash of the text breaks ordering ties between equal ids.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item of at least seven words.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, Tables(spark, data_dir)["benchmark"])


def bpe_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id, ids, n_tokens`` and ``lossless``, which flags an exact decode round trip.

    Null and empty texts produce no token ids, and duplicate rows are kept. All other columns are dropped.
    """
    return (
        BpeCodec(spark)
        .encode(docs, verify=True)
        .withColumn("n_tokens", size("ids").cast("long"))
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the output of the final stage.

    Each stage writes Parquet to its own subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new scratch directory under the shared checkpoint directory.
    """
    docs = Tables(spark, data_dir)["documents"]
    output_dir = output_dir or new_scratch_folder(spark)
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, data_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
