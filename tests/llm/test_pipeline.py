"""Each stage of the corpus pipeline on a few documents made up for the test, with columns named like those that operators add."""

import os

import pytest

import corpus_pipeline as pipeline
from lakeshore.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, lang_pred string, n_removed string, n_lines string"
ENGLISH = "the river runs slowly through the old town and the people there walk along it every evening with their friends"
FRENCH = "la rivière coule lentement dans la vieille ville et les gens y marchent chaque soir avec leurs amis près du pont"
LINE = "a long line that several documents have in common"


def table(spark, texts: list) -> tuple:
    """Documents of (text, language), and what their other columns hold."""
    rows = [(i, text, lang, "web", None if text is None else len(text), "s", "p", "r", "l") for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), rows


def kept(df) -> dict:
    assert df.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    found = {r.doc_id: r for r in df.collect()}
    assert all(tuple(r)[5:] == ("s", "p", "r", "l") and r.source == "web" for r in found.values())
    return found


def test_documents_without_a_known_language_go(spark, scratch):
    words = {"en": ENGLISH.split(), "fr": FRENCH.split()}
    texts = [(" ".join(words[lang][i:] + words[lang][:i]), lang) for lang in words for i in range(15)]
    docs, _ = table(spark, [*texts, (FRENCH, "en"), (None, "en"), ("", "fr"), ("12 + 5", None), (ENGLISH, None)])
    assert set(kept(pipeline.keep_known_language(spark, docs, scratch))) == {*range(30), 34}


def test_repeated_lines_and_emptied_documents_go(spark, scratch):
    docs, _ = table(spark, [(f"{LINE}\nfirst", "en"), (f"{LINE}\nsecond", "en"), (LINE, "en"), (None, None), ("", "en")])
    found = kept(pipeline.drop_repeated_lines(spark, docs, scratch))
    assert {i: (r.text, r.n_chars) for i, r in found.items()} == {0: (f"{LINE}\nfirst", len(LINE) + 6), 1: ("second", 6), 3: (None, None), 4: ("", 0)}


def test_one_of_each_group_of_similar_documents_stays(spark, scratch):
    docs, _ = table(spark, [(FRENCH, "fr"), (ENGLISH, "en"), (ENGLISH, "en"), (ENGLISH + " again", "en"), (None, None), ("", "en")])
    assert set(kept(pipeline.keep_first_of_similar(spark, docs, scratch))) == {0, 1, 4, 5}


def test_copies_of_benchmark_items_go(spark, scratch):
    spark.createDataFrame([(1, ENGLISH), (2, None)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs, _ = table(spark, [(FRENCH, "fr"), ("Question: " + ENGLISH.upper(), "en"), (ENGLISH.replace("slowly ", ""), "en"), (None, None)])
    assert set(kept(pipeline.drop_contaminated(spark, docs, scratch))) == {0, 3}


def test_all_documents_are_packed(spark, scratch):
    docs, rows = table(spark, [(ENGLISH, "en"), (None, None), ("word " * 9000, "en")])
    packed = pipeline.pack_sequences(spark, docs, scratch).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2} and sum(r.doc_id == 2 for r in packed) == 3
    assert max(r.offset + r.length for r in packed) <= 4096


def test_a_task_that_packs_needs_one_python_process(spark, scratch, monkeypatch, capsys):
    docs, _ = table(spark, [(ENGLISH, "en"), (None, None), ("word " * 9000, "en")])
    write = packing.staged
    monkeypatch.setattr(packing, "staged", lambda df, job: df.explain() or write(df, job))
    packed = pipeline.pack_sequences(spark, docs, scratch)
    assert capsys.readouterr().out.count("MapInPandas") == 1
    apart = packing.pack(packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert packed.columns == apart.columns and sorted(packed.collect()) == sorted(apart.collect())


@pytest.mark.parametrize("rows", [0, 2])
def test_the_pipeline_takes_tables_without_a_text(spark, scratch, rows):
    docs, _ = table(spark, [(None, "en")] * rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert pipeline.run(spark, scratch).count() == 0
