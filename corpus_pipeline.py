"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Every stage processes the full text, treats null text as empty, allows
nulls in any other column, and returns an empty result for empty input. The output rows do not
depend on input order.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.exact_dedup import drop_exact_duplicates
from fieldtally.llm.mixing import assign_cyclic_weights, resample
from fieldtally.llm.quality import drop_low_quality
from fieldtally.llm.queries import (
    CONTEXT_TOKENS,
    SOURCE_WEIGHTS,
    document_site,
    packing_layout,
)
from fieldtally.llm.sequences import extract_layout, build_training_sequences
from fieldtally.llm.simhash import drop_near_duplicates
from fieldtally.llm.tokenizer import tokenizer_path
from fieldtally.operators.relational import MissingColumnsError, require_columns
from fieldtally.paths import escape_glob, find_paths
from fieldtally.session import build_session
from fieldtally.sources.footers import validate_file_schemas
from fieldtally.workspace import materialize, scratch_scope

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "quality"],
}


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``data_dir``.

    Documents with no words are dropped. A score equal to the threshold passes, and duplicate rows
    are kept or dropped together.
    """
    return drop_low_quality(
        docs, read_corpus(spark, data_dir, "labels"), *document_site()
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Ties are broken by a hash of the other columns. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Documents with no words form one cluster. Ties are broken by a hash of the text, then by a hash
    of the other columns. Identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Upsampled rows keep their ``doc_id``, and null counts as its own source. Documents are never
    split. Duplicate rows are sampled together unless the source's cutoff falls between them.
    """
    return resample(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each piece of every document, including duplicates, to a context-length sequence.

    An empty text yields one piece containing the end-of-text token id. A text is split only if it
    is too long to fit. Pieces of equal length are assigned in a deterministic order.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", resample_sources),
    ("best_fit_packing", pack_sequences),
]


def pack_with_token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Build the sequences laid out by ``pack_sequences``, each with its token ids and pieces."""
    return build_training_sequences(docs, tokenizer_path(), CONTEXT_TOKENS)


PUBLISHED_STAGES = [*STAGES[:-1], ("sequences", pack_with_token_ids)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def publish(
    spark: SparkSession, data_dir: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Run the pipeline, writing each stage's output to ``<output_dir>/<stage>/<attempt>``.

    The final stage is written as ``sequences``: one row per sequence, with its ``input_ids``.

    Fails if ``output_dir`` contains a completed stage, unless ``resume`` is set. Resuming requires
    unchanged input. Partial output from an interrupted attempt is neither read nor deleted.
    Nothing is written if any documents or labels file is missing a required column.
    """

    def find_completed(name: str) -> list[str]:
        markers = find_paths(
            spark, f"{escape_glob(output_dir)}/{name}/attempt-*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    if not resume and any(find_completed(name) for name, _ in PUBLISHED_STAGES):
        raise FileExistsError(
            f"{output_dir} holds an earlier run: resume it, or name a new folder"
        )
    for table, columns in _REQUIRED_COLUMNS.items():
        description = f"Table {table}"
        path = f"{escape_glob(data_dir)}/{table}.parquet"
        df = require_columns(read_corpus(spark, data_dir, table), columns, description)
        validate_file_schemas(df.select(*columns), path, description)
    docs = read_corpus(spark, data_dir)
    for name, stage in PUBLISHED_STAGES:
        if not find_completed(name):
            with scratch_scope():
                writer = stage(spark, docs, data_dir).write.option(
                    _SUCCESS_MARKER_CONF, True
                )
                writer.parquet(f"{output_dir}/{name}/attempt-{uuid.uuid4().hex}")
        docs = spark.read.parquet(escape_glob(find_completed(name)[0]))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean, mix and pack a folder's documents, and print how many sequences they fill."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args(argv)
    try:
        sequences = publish(build_session(), args.data, args.output, args.resume)
    except (FileExistsError, MissingColumnsError) as error:
        parser.error(str(error))
    extract_layout(sequences).selectExpr(
        "count(*) AS pieces",
        "sum(length) AS tokens",
        "max(sequence_id) + 1 AS sequences",
    ).show()


if __name__ == "__main__":
    main()
