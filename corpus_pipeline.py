"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back
as the next stage's ``docs``. Every stage except the last returns complete rows with the input
schema, regardless of column names, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_DIR TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.language import LanguageIdentifier
from panelcast.llm.mixing import SourceMix, MixConfig, round_robin_weights
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.packing import assemble_sequences, pack_documents
from panelcast.llm.tokenizing import Vocabulary
from panelcast.session import build_session
from panelcast.sources.storage import Workspace, materialize
from panelcast.sources.tables import get_input_path, replace_table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose most likely language has a probability below 0.5.

    The model is fitted on the labelled documents and scores labelled and unlabelled ones alike.
    Null texts and texts without letters are dropped; if there are no labels, nothing else is.
    Texts are scored without truncation, and duplicate rows are kept or dropped together.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs, min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group whose five-word shingles are at least 80% alike.

    Rows without an id or without words stay. Rows that repeat an id stay or go together.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with weights 3, 1, 2 to 150% of the word count, in shuffled shards.

    Each document appears zero to two times and keeps its id. Null counts as a separate source.
    Packing reorders the rows anyway, so shards are not gathered and each text is shuffled once.
    """
    config = MixConfig(round_robin_weights(3, 1, 2), budget=1.5, max_epochs=2)
    return SourceMix.plan(docs, config).documents(gather=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments of 1024-token sequences, grouping similar documents.

    A null text yields only the end token. Duplicate rows are packed once per occurrence.
    """
    return pack_documents(
        docs, Vocabulary.load(spark, TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = spark.read.parquet(get_input_path(sf_dir, "documents"))
    *preprocessing_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for name, stage in preprocessing_stages:
            docs = workspace.save(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Overwrite the table TARGET with padded sequences built from the documents in DATA_DIR."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument("target", metavar="TARGET")
    args = parser.parse_args()
    segments_df = run(build_session("corpus pipeline"), args.data_dir)
    replace_table(
        assemble_sequences(segments_df, SEQUENCE_TOKENS, pad_id=END_ID), args.target
    )


if __name__ == "__main__":
    main()
