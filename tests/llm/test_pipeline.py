import random
from collections import Counter

import corpus_pipeline
from closebook.session import staged
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    # The toxic term and the password are synthetic test data.
    texts = {
        doc_id: " ".join(random_words(rng, 120) + ["grubnik"] * 3 * (doc_id % 4 == 0))
        for doc_id in range(120)
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        202: " ".join(random_words(rng, 50)) + " password=made.up.value",
    }
    rows = [(doc_id, text, "xx", "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, rows[3], (300, None), (301, ""), (None, "no id")])
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    outputs, input_dtypes = {}, docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, str(tmp_path)), stage_name)
        outputs[stage_name] = docs_df.collect()
        assert docs_df.dtypes == input_dtypes or stage_name == "packing"

    clean_ids = {doc_id for doc_id in range(120) if doc_id % 4} | {202, 300, 301, None}
    assert {row.doc_id for row in outputs["toxicity"]} == clean_ids | {200, 201}
    assert Counter(row.doc_id for row in outputs["near_duplicates"]) == Counter(
        clean_ids
    )
    (masked_row,) = set(outputs["secret_scan"]) - set(outputs["near_duplicates"])
    assert masked_row.text == texts[202].replace("made.up.value", "[SECRET]")

    def count_words(stage_name: str) -> int:
        return sum(len((row.text or "").split()) for row in outputs[stage_name])

    assert count_words("mixing") == round(1.5 * count_words("secret_scan"))
    assert all(row.n_chars == len(row.text) for row in [masked_row, *outputs["mixing"]])
    assert Counter(
        row.doc_id for row in outputs["packing"] if row.start == 0
    ) == Counter(row.doc_id for row in outputs["mixing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
