from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.sequences import extract_layout
from fieldtally.llm.tokenizer import tokenizer_path
from fieldtally.operators.relational import MissingColumnsError
from fieldtally.workspace import materialize
from tests.llm.samples import row_multiset
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import expected_groups
from tests.llm.test_tokens import assert_contiguous_packing


def run_stages_sequentially(spark, docs, data_dir):
    """Run each stage in order and return the collected input rows and each stage's output."""
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.pack_sequences
        results.append(docs.collect())
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def count_words_by_source(rows):
    return sum(
        (Counter({row.source: len(row.text.split())}) for row in rows), Counter()
    )


def test_every_stage_produces_expected_output(spark, small_dir):
    stage_outputs = run_stages_sequentially(
        spark, read_corpus(spark, small_dir), small_dir
    )
    raw, filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    retained_ids = ids(filtered)
    assert sum(
        retained_ids[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
    assert set(exact_deduped) == set(
        {row.text: row for row in sorted(filtered)}.values()
    )
    assert ids(near_deduped) == Counter(
        {group[2] for group in expected_groups(exact_deduped)}
    )

    for source, target in reference_targets(
        count_words_by_source(near_deduped)
    ).items():
        max_words = max(
            len(row.text.split()) for row in near_deduped if row.source == source
        )
        assert count_words_by_source(mixed)[source] == pytest.approx(
            target, abs=max_words / 2 + 1
        )
    assert 1 < max(ids(mixed).values()) <= 3
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)
    assert (
        assert_contiguous_packing(packed, 2048)
        <= 1.01 * sum(row.length for row in packed) / 2048
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *_, near_deduped, mixed, packed = run_stages_sequentially(
        spark, odd_docs, str(tmp_path)
    )
    assert ids(near_deduped) == Counter([2, 6, 7, 8, 8, None, -9])
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)


def test_run_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, given_docs, tmp_path, monkeypatch
):
    def make_stage(expression):
        return lambda spark, docs, data_dir: docs.selectExpr(f"{expression} AS doc_id")

    def publish(first_expr, second_expr, **options):
        stages = [
            ("first", make_stage(first_expr)),
            ("second", make_stage(second_expr)),
        ]
        monkeypatch.setattr(corpus_pipeline, "PUBLISHED_STAGES", stages)
        return corpus_pipeline.publish(
            spark, small_dir, f"{tmp_path}/run [1]", **options
        )

    failing_expr = "bigint(raise_error('stopped on purpose'))"
    with pytest.raises(Exception, match="stopped on purpose"):
        publish("doc_id + 1", failing_expr)
    with pytest.raises(FileExistsError, match="earlier run"):
        publish("doc_id + 1", "doc_id * 2")
    resumed = publish(failing_expr, "doc_id * 2", resume=True)
    assert ids(resumed.collect()) == Counter(
        (doc["doc_id"] + 1) * 2 for doc in given_docs
    )


def test_published_sequences_round_trip_to_document_token_ids(
    spark, tiny_dir, tmp_path
):
    sequences = corpus_pipeline.publish(spark, tiny_dir, str(tmp_path))
    pieces = defaultdict(dict)
    for row in pq.read_table(next(tmp_path.glob("sequences/*"))).to_pylist():
        assert (
            len(row["input_ids"])
            == sum(piece["length"] for piece in row["pieces"])
            <= 2048
        )
        for piece in row["pieces"]:
            token_ids = row["input_ids"][piece["offset"] :][: piece["length"]]
            assert (
                pieces[piece["doc_id"]].setdefault(piece["start"], token_ids)
                == token_ids
            )

    mixed = spark.read.parquet(f"{tmp_path}/source_mixing/*")
    encode = Tokenizer.from_file(tokenizer_path()).encode
    for doc in mixed.collect():
        restored = [
            token
            for _, token_ids in sorted(pieces[doc.doc_id].items())
            for token in token_ids
        ]
        assert restored == [*encode(doc.text, add_special_tokens=False).ids, 0]
    repartitioned = mixed.repartition(3)
    assert row_multiset(extract_layout(sequences)) == row_multiset(
        corpus_pipeline.pack_sequences(spark, repartitioned, "")
    )


@pytest.mark.parametrize(
    "table, column", [("documents", "text"), ("labels", "quality")]
)
@pytest.mark.parametrize("faulty_part", [0, 1])
def test_publish_writes_nothing_if_part_file_is_missing_column(
    spark, tiny_dir, tmp_path, table, column, faulty_part
):
    for name in ("documents", "labels"):
        rows = pq.read_table(f"{tiny_dir}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(2):
            missing_columns = [column] if (name, part) == (table, faulty_part) else []
            pq.write_table(
                rows.drop_columns(missing_columns),
                tmp_path / f"{name}.parquet/{part}.parquet",
            )
    with pytest.raises(MissingColumnsError, match=rf"{table} lacks \['{column}'\]"):
        corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
