"""Piece encoding, Merkle manifests and periodic runs against the library or brute-force versions; all rows are made up."""

import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from lakeshore.llm import jobs, merkle, periods, pieces

LETTERS = ["abcdefgh", " \n\tab", "eaiounst ", "▁ a", "漢字の𠮷🎉é́ ", "<s></0x1>▁ ", "aA-_=+/0123456789²."]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(model):
    rng = random.Random(1)
    encoder, library = pieces.piece_encoder(model), SentencePieceProcessor(model_file=model)
    vocabulary = list(encoder.ids)
    texts = ["".join(rng.choices(rng.choice([*LETTERS, vocabulary]), k=rng.randint(0, 40))) for _ in range(5000)]
    for text in [*texts, "", " ", "a" * 50_000, " " * 5000, "\x00", "x y " * 3000]:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids)


def test_merging_gives_the_pieces_found_by_backtracking(model):
    encoder, rng = pieces.piece_encoder(model), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(["eaiounst", "thiserng", "▁aneth"]), k=rng.randint(1, 30)))
        assert encoder.split(text) == encoder.merge(text)


def test_encoding_keeps_columns_and_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (2, "two  words", "c"), (None, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = pieces.encode_pieces(df, model)
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted((len(r.ids) // 4, r.decoded) for r in got.collect()) == [(2, ""), (2, ""), (3, "x"), (5, "two  words")]
    assert pieces.encode_pieces(df.limit(0), model).count() == 0


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def whole_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and for each the digests beside it, level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, own in enumerate(at):
            start = own - own % 8
            proofs[i].append(("".join(nodes[start:own]), "".join(nodes[own + 1 : start + 8])))
            at[i] //= 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[700, 1, 0, 9, 64, 65], [40_000, 33], [2] * 70])
def test_manifest_equals_one_tree_built_whole(spark, sizes):
    rng = random.Random(3)
    rows = []
    for i, n in enumerate(sizes):
        for _ in range(n):
            k = len(rows)
            rows.append((None if i == 1 else f"é{i}", k * 7919 % 100_003 if k else None, digest(str(k)), digest(str(k if k % 3 else -k))))
    rng.shuffle(rows)
    trees: dict = {}
    for tree, key, leaf, received in rows:
        trees.setdefault(tree, []).append((key is not None, key, leaf, received))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    parts = [whole_tree([leaf for *_, leaf, _ in sorted(trees[t])]) for t in names]
    root, above = whole_tree([sub for sub, _ in parts])
    expected = []
    for t, (sub, proofs), upper in zip(names, parts, above):
        for (_, key, leaf, node), proof in zip(sorted(trees[t]), proofs):
            for before, after in proof + upper:
                node = digest(before + node + after)
            expected.append((key, leaf, sub, root, digest("".join(a + b for a, b in proof + upper)), node, node == root))
    df = spark.createDataFrame(rows, "tree string, key long, leaf string, received string")
    assert sorted(map(tuple, merkle.merkle_manifest(df).collect()), key=str) == sorted(expected, key=str)


def test_row_digests_and_an_empty_manifest(spark):
    df = spark.createDataFrame([(1, "é", None)], "a long, b string, c string")
    assert df.select(merkle.row_digest("a", "b", "c")).first()[0] == digest("1:12:é-")
    empty = spark.createDataFrame([], "tree string, key long, leaf string, received string")
    assert merkle.merkle_manifest(empty).count() == 0


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least six words and four periods, by trying every period at every place."""
    found: dict = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts: list = [None, "", " \t", "x " * 5000, "a b c " * 4, "É É É É É É", "a a a a a"]
    for _ in range(800):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 5)
            words[start:] = (words[start : start + period] * 50)[: len(words) - start]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periods.collapse_runs(df).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = every_run(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periods.collapse_runs(df.limit(0)).count() == 0
    summary = {r.doc_id: r for r in jobs.run_summary(df).collect()}
    assert tuple(summary[4])[:6] == (4, 1, 0, 12, 3, 4000) and tuple(summary[0])[1:6] == (0, None, None, None, None)
    assert summary[4].runs_sha256 == digest("0,12,3\n") and summary[0].collapsed_sha256 == digest("")
