"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents kept so far and the folder of
tables, and returns the documents that it keeps; the last one returns their
token ids. ``run`` writes what each stage returns to the shared folder and
reads it back, so a lost executor never repeats an earlier stage.

All stages read whole texts, however long, and decide on single rows: ids may
be missing, repeated or shared by different texts. Null and empty texts count
as equal, so one row of them is left, and no stage drops them for what they
hold unless the classifier scores the empty text as bad. An empty table gives
an empty one. Other columns are kept as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kilowatch.llm import decontaminate, exact_dedup, near_duplicates, quality, sentence_pieces
from kilowatch.llm.queries import quality_labels
from kilowatch.llm.saved import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = quality_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.drop_low_quality(docs, quality.train_quality(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the newest document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_out_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts as SentencePiece ids."""
    return sentence_pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("benchmark passages", keep_out_benchmark),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
