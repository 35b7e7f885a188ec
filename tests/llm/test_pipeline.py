"""Test the pipeline on a synthetic corpus with injected cases for each stage."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from rolescout.llm.workspace import persist_table
from rolescout.operators.bounded import local_table
from tests.llm.support import make_corpus, replace_random_words, random_words

VOCABULARY = random_words("everyday", 300)


def make_clean_text(seed: int | str, num_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


# "Zorgul" is a placeholder for a toxic term.
LABELLED_TEXTS = [
    make_clean_text(doc_id) + " zorgul" * 4 * (doc_id % 4 == 3) for doc_id in range(200)
]
INJECTED_TEXTS = {
    "toxic": make_clean_text("toxic") + " Zorgul, zorgul, zorgul, zorgul!",
    "copy": LABELLED_TEXTS[0],
    "near copy": " ".join(replace_random_words(LABELLED_TEXTS[1].split(), 0, 1)),
    "quoting": f"{make_clean_text('before')} Q {make_clean_text(2, 60)} Z {make_clean_text('after')}",
    "only a quote": make_clean_text(4, 60),
    "quoting the toxic": f"{make_clean_text('own')} {make_clean_text(3, 60)}",
    "leak": f"{make_clean_text('leak')} {make_clean_text('item', 20)}",
    "long": make_clean_text("long", 30_000),
    "null": None,
    "empty": "",
}
INJECTED_DOC_IDS = {
    name: len(LABELLED_TEXTS) + i for i, name in enumerate(INJECTED_TEXTS)
}


def write_data_dir(spark, data_dir, texts: list[str | None]) -> str:
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    tables = {
        "documents": make_corpus(spark, texts, source=sources).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": local_table(
            spark,
            [(n, int(n % 4 == 3)) for n in range(len(LABELLED_TEXTS))],
            "doc_id long, toxic int",
        ),
        "benchmark": local_table(
            spark,
            [(0, make_clean_text("item", 20)), (1, None)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    texts = [*LABELLED_TEXTS, *INJECTED_TEXTS.values()]
    data_dir = write_data_dir(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, before, stage_changes = docs.dtypes, dict(enumerate(texts)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        duplicate_df = docs.where("doc_id = 0")
        null_id_df = docs.where("doc_id = 1").withColumn("doc_id", lit(None))
        docs = persist_table(
            stage(spark, docs.union(duplicate_df).union(null_id_df), data_dir)
        )
        rows = docs.collect()
        after = {row.doc_id: row.text for row in rows}
        assert (docs.dtypes, len(rows)) == (input_dtypes, len(after))
        assert all(
            row.id == {"id": row.doc_id} and (row.n_chars or 0) == len(row.text or "")
            for row in rows
        )
        stage_changes.append(
            (before.keys() - after.keys(), dict(after.items() - before.items()))
        )
        before = after

    assert stage_changes == [
        ({*range(3, len(LABELLED_TEXTS), 4), INJECTED_DOC_IDS["toxic"]}, {}),
        (
            {
                INJECTED_DOC_IDS["copy"],
                INJECTED_DOC_IDS["near copy"],
                INJECTED_DOC_IDS["empty"],
            },
            {},
        ),
        (
            {INJECTED_DOC_IDS["only a quote"]},
            {
                INJECTED_DOC_IDS[
                    "quoting"
                ]: f"{make_clean_text('before')} Q Z {make_clean_text('after')}"
            },
        ),
        ({INJECTED_DOC_IDS["leak"]}, {}),
    ]
    mix = corpus_pipeline.mix_to_weights(spark, docs.union(docs), data_dir).toPandas()
    assert mix["taken"].sum() == pytest.approx(
        1.5 * sum(len((text or "").split()) for text in before.values()), abs=2
    )
    assert (
        not mix.duplicated(["slot", "offset"]).any()
        and not mix.duplicated(["doc_id", "epoch"]).any()
    )
    assert (mix["text"] == mix["doc_id"].map(before)).all()


def test_empty_corpus(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert (mix.columns[-4:], mix.collect()) == (
        ["slot", "offset", "epoch", "taken"],
        [],
    )
