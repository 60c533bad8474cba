"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import tracemalloc
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import contamination, language, lines, packing, pseudonyms, sharding, similarity, substrings, toxicity, vectors, words
from lakeshore.llm.common import connected, discard, staged

SCHEMA = "doc_id long, text string, lang string, score string, component_id int"


def made_up_texts() -> list[tuple]:
    """Invented words in copies, near copies and odd rows: null, empty, blank, repeated, one long word, null key."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for i in range(12):
        copy = rows[i].split()
        copy[rng.randrange(len(copy))] = "edited"
        rows += [rows[i], " ".join(copy), rows[i] + "\n" + rows[i + 1]]
    rows += [None, "", "  \n\t ", "x" * 3000, "É é, ß. " * 30, "A", "a"]
    found = [(i, t) for i, t in enumerate(rows)]
    found += [found[3], (None, rows[3]), (5, "another text under a used key")]
    return [(i, t, None, "s", 1) for i, t in found]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups_match_all_pairs(texts, no_texts):
    rows = [(r[0], r[1]) for r in made_up_texts()]
    sets = []
    for _, text in rows:
        words = (text or "").replace("A", "a").split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted(((k, len(s), smallest[g]) for (k, _), s, g in zip(rows, sets, group)), key=str)
    got = similarity.similar_groups(texts, words=3, percent=90).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == expected
    assert similarity.similar_groups(no_texts).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_links_of_many_near_copies_match_all_pairs(spark, words, percent):
    """Invented texts: copies of a few originals with more and more edits, so that many pairs lie near the limit."""
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(6):
        original = rng.choices(vocabulary, k=rng.choice([3, 12, 40, 90, 200]))
        for edits in range(35):
            copy = list(original)
            for _ in range(rng.randint(0, edits // 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(copy[rng.randint(0, len(copy) // 15) :])
    sets = [{tuple(r[i : i + words]) for i in range(max(len(r) - words + 1, 1))} for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    df = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    got = similarity.similar_groups(df, words=words, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_repeated_strings_match_brute_force(texts, no_texts):
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_texts()]
    first: dict = {}
    for key, data in rows:
        for i in range(len(data) - 49):
            if key is not None:
                first[data[i : i + 50]] = min(key, first.get(data[i : i + 50], key))
    expected = []
    for key, data in rows:
        gone = {j for i in range(len(data) - 49) if key is not None and first[data[i : i + 50]] < key for j in range(i, i + 50)}
        expected.append((key, hashlib.md5(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest(), len(gone)))
    got = substrings.drop_repeated_strings(texts).select("doc_id", F.md5("kept"), "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert substrings.drop_repeated_strings(no_texts).count() == 0


def test_repeated_strings_move_little_more_than_the_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(500)]
    bodies = [" ".join(rng.choices(words, k=400)) for _ in range(100)]  # each text is there twice
    rows = spark.createDataFrame([(i, body) for i, body in enumerate(bodies * 2)], "key long, text string").coalesce(1)
    moved = substrings.dealt_stretches(rows, 50).agg(F.sum(F.octet_length("packed"))).first()[0]
    assert 0 < moved < 2 * 2 * sum(map(len, bodies))


def test_repeated_lines_leave_the_later_document(spark, no_texts):
    a, b, c = ("the first long line of it", "a second line, also long", "something else altogether")
    rows = [(1, f"{a}\n{b}\nend"), (2, f"{c}\n{a}\n{b}"), (3, f"{b}\n{c}"), (4, None), (5, ""), (None, a), (6, "end")]
    df = spark.createDataFrame([(k, t, None, "s", 1) for k, t in rows], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_repeated_lines(df).collect()}
    assert got[1] == (f"{a}\n{b}\nend", 0) and got[2] == (c, 2) and got[3] == ("", 2)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[6] == ("end", 0) and got[None] == (a, 0)
    assert lines.patience_matches([1, 2, 3, 4], [9, 2, 3, 1]) == [(1, 1), (2, 2)]
    assert lines.drop_repeated_lines(no_texts).count() == 0


def test_repeated_lines_go_in_any_order_and_however_short(spark):
    a, b = "the first long line of it", "a second line, also long"
    verse = "\n".join(["so short", "are these", "", "lines", "of verse"])
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{a}\n{b}\nnew"), (3, verse), (4, f"own\n{verse}\nend"), (5, "so short\nlines")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new", 3: verse, 4: "own\nend", 5: rows[4][1]}


def test_edited_benchmark_copies_are_found(spark, texts, no_texts):
    item = "which of these seven rivers runs north through the old town before it meets the sea"
    edited = item.replace("seven", "eight").replace("old ", "")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    more = spark.createDataFrame([(900, "So: " + edited.upper() + "! Yes.", None, "s", 1)], SCHEMA)
    got = contamination.contaminated(texts.union(more), bench).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(900, 1)] and 0.6 < got[0].score < 1
    assert contamination.contaminated(no_texts, bench).count() == 0


def test_frequent_edited_copies_are_found(spark):
    item = [f"word{i}" for i in range(40)]
    edited = [w if i < 20 or i % 3 else f"other{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(0, " ".join(item))] + [(i, " ".join(edited)) for i in range(1, 30)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in contamination.contaminated(docs, bench).collect()} == set(range(30))


def test_packing_is_gapless_and_whole(texts, no_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(packing.tokenized_pieces(texts, path, length=64), capacity=64).toPandas()
    direct = packing.WordTokenizer(path).tokenizer
    total = sum(len(direct.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in made_up_texts())
    assert pieces["length"].sum() == total
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 64
    assert placed["sequence_id"].nunique() <= -(-total // 64) * 1.1 + 1
    assert packing.pack(packing.tokenized_pieces(no_texts, path)).count() == 0


def test_packing_never_shuffles_the_tokens(spark, capsys):
    pieces = spark.createDataFrame([(1, 3, b"abc"), (2, 3, b"def"), (3, 8, b"g")], "doc_id long, length long, ids binary")
    packed = packing.pack(pieces, capacity=8)
    packed.explain("formatted")
    moved = [step for step in capsys.readouterr().out.split("\n\n") if "Exchange" in step.split("\n")[0]]
    assert moved and not any("ids#" in step for step in moved)
    assert sorted((r.length, r.offset) for r in packed.collect()) == [(3, 0), (3, 3), (8, 0)]


def test_sketches_differ_by_no_more_bits_than_sets():
    rng = np.random.default_rng(3)
    for changed in (0, 1, 7, 40):
        one = rng.integers(0, 1 << 63, 400, np.uint64)
        other = np.concatenate([one[changed:], rng.integers(0, 1 << 63, changed, np.uint64)])
        flipped = sum(int(x).bit_count() for x in (similarity._sketch(one) ^ similarity._sketch(other)).view(np.uint64))
        assert changed <= flipped <= 2 * changed


def test_join_keys_are_shuffled_in_slices(spark, monkeypatch):
    written = []
    monkeypatch.setattr(similarity, "staged", lambda df, job: written.append(df.count()) or staged(df, job))
    blocks = spark.range(4000).selectExpr("id AS node", "xxhash64(id div 2) AS block").union(spark.sql("SELECT -1L, 5L"))  # all but one in pairs
    found = similarity._in_slices(blocks, "block", similarity._with_partners)
    assert sorted(r.node for part in found for r in part.collect()) == list(range(4000))
    assert max(written) < 1500


def test_hashing_words_takes_little_memory():
    texts = ["some words of a text " * 50] * 4000
    words._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(len(hashes) for hashes, _, _ in words.word_hashes(texts)) == 5 * 50 * 4000
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_discarded_tables_leave_no_files(spark):
    kept, dropped = staged(spark.range(3), "discarding"), staged(spark.range(3), "discarding")
    folder = os.path.dirname(dropped.inputFiles()[0].removeprefix("file:"))
    discard(dropped)
    assert not os.path.exists(folder) and kept.count() == 3


def test_a_new_shard_only_takes(spark):
    keys = spark.range(3000).select(F.when(F.col("id") > 5, F.col("id")).alias("id"))
    weights = {0: 1.0, 1: 2.0, 2: 1.0, 3: 0.0}
    rows = keys.select(sharding.rendezvous_shard(F.col("id"), weights).alias("a"), sharding.rendezvous_shard(F.col("id"), weights | {4: 1.0}).alias("b")).collect()
    assert all(r.a == r.b or r.b == 4 for r in rows)
    assert 0.45 < sum(r.a == 1 for r in rows) / len(rows) < 0.55 and not any(r.a == 3 for r in rows)


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([base, base + 0.1 * rng.standard_normal((60, 16)), base[:9]]))]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, rows[0][1], None), (504, [1.0, None], 1), (505, [], 1)]
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k, *_ in odd)


def test_every_link_of_a_large_group_is_counted(spark):
    rng = np.random.default_rng(3)
    group = rng.standard_normal(32) + 0.15 * rng.standard_normal((3000, 32))
    rows = np.concatenate([group, rng.standard_normal((3000, 32))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = vectors.similar_vectors(df).toPandas().sort_values("vec_id")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert got["n_links"].tolist() == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
    assert (got["component_id"][:3000] == 0).all()


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    values = ["4539 1488 0343 6467", "4539148803436467", "1999-12-31", "10.0.255.1", "jo.doe@mail.example", "4539148803436468"]
    df = spark.createDataFrame([(i, f"see {v} now {v}.", i) for i, v in enumerate(values)] + [(9, None, 1), (10, "", 1)], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, F.lit("key")).collect()}
    found = [got[i].text[4:].split(" now ")[0] for i in range(len(values))]
    assert all(got[i].text == f"see {v} now {v}." for i, v in enumerate(found))
    assert found[0].replace(" ", "") == found[1] != values[1] and found[5] == values[5]
    digits = [int(c) for c in reversed(found[1])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert np.datetime64(found[2]) and found[4].endswith("@mail.example") and got[9].text is None and got[10].text == ""


def test_dates_with_the_day_first_or_a_time_are_replaced(spark):
    # made-up dates
    values = [f"{d}/{m:02}/2023" for d in range(13, 29) for m in range(1, 13)] + ["2024-05-01T12:00", "31/02/2023"]
    df = spark.createDataFrame([(i, f"on {v}.") for i, v in enumerate(values)], "doc_id long, text string")
    got = [r.text[3:-1] for r in pseudonyms.pseudonymise(df, F.lit("key")).orderBy("doc_id").collect()]
    assert len(set(got)) == len(values) and got[-1] == values[-1]
    assert all(a != b and int(b[:2]) > 12 and datetime.strptime(b, "%d/%m/%Y") for a, b in zip(values[:-2], got))
    assert got[-2][10:] == "T12:00" and got[-2] != values[-2] and np.datetime64(got[-2])


def test_languages_and_toxicity_are_learned(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = language.held_out(F.col("doc_id"))
    found = language.identify_languages(docs.where(held), language.fit_profiles(docs.where(~held)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(odd, language.fit_profiles(docs)).collect()} == {"und"}
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    scored = toxicity.score_toxicity(docs, model).join(labels.where(held), "doc_id").groupBy("toxic").agg(F.avg("score")).collect()
    by = dict(map(tuple, scored))
    assert by[1] > by[0] + 0.3
    assert toxicity.score_toxicity(odd, model).where("distance = 0").count() == 3


def test_repeated_texts_do_not_change_language_profiles(spark):
    texts = [("xx", f"some text {w}") for w in ("one", "two", "three")] + [("yy", "quelque texte")]
    once, often = (spark.createDataFrame(texts * n, "lang string, text string") for n in (1, 100))
    few = language.fit_profiles(often, fit_rows=4).sort_values(["lang", "place"], ignore_index=True)
    assert few.equals(language.fit_profiles(once, fit_rows=4).sort_values(["lang", "place"], ignore_index=True)) and set(few["lang"]) == {"xx", "yy"}


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected(links).collect()} == {0} and connected(links).count() == 60
    assert connected(links.limit(0)).count() == 0
