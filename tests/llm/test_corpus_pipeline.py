import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from presstally.workspace import materialize
from tests.llm.helpers import CONFLICTING_COLUMNS, random_text, collect_sorted, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, f"site {i % 15}", len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    docs = docs.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "removed_lines")),
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_applies_its_changes_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, rng.randint(6, 30)) for doc_id in range(100)}
    passage = random_text(rng, 7)
    notice = "We use cookies on this site."
    texts = dict(clean)
    texts |= {doc_id: f"{notice}\n{clean[doc_id]}" for doc_id in range(40, 70)}
    texts |= {doc_id: f"{clean[doc_id]} {passage}" for doc_id in (10, 11, 12)}
    texts |= {
        100: clean[1],
        101: clean[2].replace(" ", "  "),
        102: f"{clean[3]}\n{notice}",
    }
    # Synthetic low-quality documents.
    texts |= {
        doc_id: random_text(rng).replace(" ", " $$$ ") for doc_id in range(200, 230)
    }
    labels = [(doc_id, int(doc_id < 200)) for doc_id in texts]
    null_id_text = random_text(rng)
    rows = [*texts.items(), (5, clean[5]), (None, null_id_text), (300, None), (301, "")]
    docs = write_tables(spark, tmp_path, rows, labels)

    expected = {doc_id: text for doc_id, text in texts.items() if doc_id < 200} | {
        None: null_id_text
    }
    changes = [
        {},
        {doc_id: clean[doc_id] for doc_id in range(40, 70)} | {102: clean[3]},
        dict.fromkeys([100, 101, 102]),
        {11: clean[11], 12: clean[12]},
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES, changes):
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        actual = docs.collect()
        assert docs.schema.simpleString() == input_docs.schema.simpleString(), name
        assert {row.doc_id: row.text for row in actual if row.text} == expected, name
        assert all(row.n_chars == len(row.text or "") for row in actual), name
        assert {row[5:] for row in actual} == {
            (*CONFLICTING_COLUMNS, "removed_lines")
        }, name

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted(packed.select("doc_id")) == collect_sorted(
        docs.select("doc_id").distinct()
    )


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_pipeline_runs_without_training_data(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts)
