import numpy as np

import corpus_pipeline
from gridpanel.llm.corpus import CORPUS_SCHEMAS
from gridpanel.session import create_local_dataframe
from tests.llm.support import reference_token_ids, generate_text
from tests.support import collect_sorted_rows


def test_stages_filter_expected_documents_and_rerun_reuses_output(spark, tmp_path):
    clean = {n: generate_text(n, 60 + 30 * n) for n in range(40)}
    # Mix synthetic low-quality, toxic and duplicate documents in with the clean ones.
    low_quality = {
        100: None,
        101: "",
        102: "spam " * 200,
        103: " | ".join(generate_text(103, 90).split()),
    }
    toxic = {n: f"You idiot. {generate_text(n, 80)}" for n in range(200, 230)}
    duplicates = {300: clean[5], 301: f"{clean[6]} One more.", 302: f"Home\n{clean[7]}"}
    texts = (
        clean
        | low_quality
        | toxic
        | duplicates
        | {0: f"{clean[0]}\nAll rights reserved."}
    )
    doc_rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (1, clean[1])]
    ]
    label_rows = [(n, None, int(n in toxic)) for n in (*range(30), *range(200, 220))]
    for table_name, rows in (("documents", doc_rows), ("labels", label_rows)):
        df = create_local_dataframe(spark, rows, CORPUS_SCHEMAS[table_name])
        df.coalesce(2).write.parquet(f"{tmp_path}/{table_name}.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    expected_ids_by_stage = {
        "quality": [*clean, *toxic, *duplicates, 1],
        "toxicity": [*clean, *duplicates, 1],
        "near_duplicates": [*clean],
    }
    for stage, expected in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
        ] == sorted(expected)
    token_bytes = b"".join(
        ids for _, _, ids in collect_sorted_rows(packed_df, "doc_id", "piece", "ids")
    )
    expected = [n for text in clean.values() for n in (*reference_token_ids(text), 0)]
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected

    output_paths = set((tmp_path / "out").rglob("*"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == packed_df.count()
    )
    assert set((tmp_path / "out").rglob("*")) == output_paths
