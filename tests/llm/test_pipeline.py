"""Pipeline tests on synthetic documents, each designed to exercise one stage."""

import corpus_pipeline
from tests.comparing import assert_same_rows, as_tuples
from tests.llm.corpus import generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)}
    passage = " ".join(texts[1].split()[:60])
    email = "made.up7@example.com"
    texts |= {10: texts[0].upper(), 11: None, 12: texts[0] + " more"}
    texts |= {
        13: f"{passage} then {generate_text(13, 100)}",
        14: f"{generate_text(14, 100)} {email}",
    }
    rows = [
        (n, text, "en", None, text and len(text))
        for n, text in [*texts.items(), (2, texts[2])]
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    outputs = {}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == spark.createDataFrame([], SCHEMA).schema
        assert docs.filter("n_chars != length(text)").isEmpty()
        outputs[name] = sorted(as_tuples(docs["doc_id", "text"]))

    assert [n for n, _ in outputs["quality_rules"]] == [
        0,
        1,
        2,
        *range(2, 10),
        12,
        13,
        14,
    ]
    assert [n for n, _ in outputs["near_dedup"]] == [*range(10), 13, 14]
    assert outputs["substring_dedup"][10:] == [
        (13, f"then {generate_text(13, 100)}"),
        (14, texts[14]),
    ]
    assert (
        outputs["pii"][:10] == list(texts.items())[:10]
        and email not in outputs["pii"][-1][1]
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))[
        "doc_id", "piece", "ids_crc32"
    ]
    last_stage_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_same_rows(packed_df, last_stage_df["doc_id", "piece", "ids_crc32"])
    assert packed_df.count() == 12


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
