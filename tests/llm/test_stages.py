"""Test that each corpus pipeline stage drops exactly the documents it is meant to filter out."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import make_documents_df, table, generate_text
from wardcast.sources.warehouse import Warehouse

# Made-up words that stand in for insults.
TOXIC_PHRASE = "zorblax quux grimble"
BENCHMARK_ITEM = generate_text(2, 30)


def write_tables(spark, data_dir, document_rows, label_rows):
    make_documents_df(spark, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {
        n: f"{generate_text(1000 + n, 100)} {TOXIC_PHRASE * (n % 5 == 0)}"
        for n in range(200)
    }
    texts |= {
        300: texts[1],
        301: f"{texts[2]} and more",
        302: f"{generate_text(7, 5000)} {BENCHMARK_ITEM}",
        303: None,
        304: "",
    }
    write_tables(
        spark,
        tmp_path,
        [*texts.items(), (3, texts[3])],
        [(n, int(n % 5 == 0)) for n in range(150)],
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    warehouse = Warehouse(spark, tmp_path / "out")
    remaining_ids = [*texts, 3]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 200, 5), [1, 3, 303], [301], [302]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = warehouse.read(stage_name)
        assert stage_df.columns == make_documents_df(spark, []).columns
        assert sorted(stage_df.select("doc_id", "text").collect()) == [
            (n, texts[n]) for n in sorted(remaining_ids)
        ]
    assert sorted(
        row.doc_id for row in result_df.filter("round_trips").collect()
    ) == sorted(remaining_ids)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_all_null_input_passes_through(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
