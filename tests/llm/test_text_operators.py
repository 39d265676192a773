"""Each operator on small rows made up for the test, against a plain restatement of what it should return."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import blocks, bpe, language_model, phrase_index, shards, similarity_join, substring_dedup, token_counts, token_files, toxicity, vector_search
from quillspark.llm.components import connected_components
from quillspark.llm.tokenizer_files import PieceEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, block string, h1 string"


def texts() -> list[str | None]:
    """Random words of a small vocabulary with copies, shared passages, odd white space and odd characters."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "to", "Re", "été", "ß") for b in ("n", "la", "mi.", "so,", "42")]
    passage = " ".join(rng.choice(words) for _ in range(40))
    plain = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 4, 12, 25, 60, 200, 200)]
    near = plain[6].split(" ")
    near[100] = "changed"
    return [None, "", " \t\n", *plain, plain[6], " ".join(near), f"{plain[4]}\r\n{passage}", f"{passage}  {plain[3]}",
            "x " * 300, "y" * 5_000, "<|endoftext|> a<|endoftext|>", "İ, Σ. don't\x1cstop　é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 4 else "en", "hot" if i % 3 else None, "clash", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return (re.sub(rb"[A-Z]", lambda m: m[0].lower(), raw) if lower else raw).split()


def test_repeated_passages_go_but_their_first_copy(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        words, gone = words_of(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i * 3] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    for block_bytes in (substring_dedup.BLOCK_BYTES, 500):
        got = substring_dedup.remove_repeats(docs, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in got} == want
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize(("n", "threshold", "group_grams"), [(4, (85, 100), 600_000), (5, (80, 100), 300)])
def test_near_duplicates_equal_brute_force(docs, empty, n, threshold, group_grams):
    sets = {}
    for i, text in enumerate(texts()):
        w = words_of(text, lower=True)
        sets[i * 3] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if either and threshold[1] * shared >= threshold[0] * either:
                    group[a] = group[b] = min(group[a], group[b])
    got = similarity_join.near_duplicates(docs, n, threshold, 2_000, group_grams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.near_duplicates(empty).count() == 0


def test_texts_that_only_share_a_phrase_are_not_compared(spark):
    """One group of 60 texts (made up for the test) with the same opening; every third is a near copy of the one before it."""
    numbers = random.Random(3)
    written = []
    for i in range(60):
        own = [f"w{numbers.randrange(10_000)}" for _ in range(40 + 6 * i)]
        written.append([*written[-1][:-1], "end"] if i % 3 == 2 else ["with", "kind", "regards", "from", "all", "of", "us", *own])
    _, grams, offsets = next(similarity_join.shingle_sets([" ".join(w) for w in written]))
    sizes = np.diff(offsets).tolist()
    rows = [(1, i, size, field) for i, (size, field) in enumerate(zip(sizes, similarity_join.sketches(grams, offsets)))]
    members = spark.createDataFrame(rows, "leader long, doc_id long, n_shingles long, sketch binary")
    for group_members in (similarity_join.SKETCHED_MEMBERS, 25):
        kept = similarity_join.plausible_members(members, group_members=group_members).collect()
        assert sorted((r.leader, r.doc_id) for r in kept) == sorted((i, j) for i in range(1, 60, 3) for j in (i, i + 1))


def test_many_short_notices_are_compared_in_small_blocks(spark):
    """Notices with the same opening words and another number: few n-grams, but many members in one group."""
    members = spark.range(5_000).select(F.lit(1).alias("leader"), F.col("id").alias("doc_id"), F.lit(5).alias("n_shingles"))
    assert [r.n_blocks for r in similarity_join.group_blocks(members).collect()] == [3]

    notices = [f"the office is closed today because of notice number {i % 90} {'until further word ' * (i % 3)}".split() for i in range(120)]
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in notices]
    group = list(range(len(sets)))
    for _ in range(3):
        for a, b in itertools.product(range(len(sets)), repeat=2):
            if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(notices)], "doc_id long, text string")
    got = similarity_join.near_duplicates(table, 4, (70, 100), group_members=25).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_benchmark_phrases(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(texts()[9].split(" ")[50:70])), (2, "Changed"), (3, None), (4, "x X x")],
                                  "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for r in items.collect():
        w = split(r.text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(r.item_id))
    want = {}
    for i, text in enumerate(texts()):
        w, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want[i * 3] = (len(w), len(hit), sorted(found))
    got = phrase_index.contamination(docs, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == want
    assert phrase_index.contamination(empty, items).count() == 0


def test_tokens_equal_the_library(spark, docs, empty, scratch):
    from tokenizers import Tokenizer
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_path(name)
        library = Tokenizer.from_file(path)
        want = {i * 3: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
        with open(path, "rb") as f:
            own = PieceEncoder(f.read())
        assert [np.frombuffer(p, "<u4").tolist() for p in own.encode(texts())] == list(want.values())
        counted = token_counts.count_tokens(docs, path, f"{scratch}/{name}-cache")
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(ids) for i, ids in want.items()}
        stored = token_counts.read_cache(spark, f"{scratch}/{name}-cache").count()
        assert stored == len({t or "" for t in texts()})
        token_counts.count_tokens(docs, path, f"{scratch}/{name}-cache")
        assert token_counts.read_cache(spark, f"{scratch}/{name}-cache").count() == stored
        token_files.write_token_file(docs, path, f"{scratch}/{name}-file", end_id=1)
        rows, start = sorted(token_files.read_token_file(spark, f"{scratch}/{name}-file").collect()), 0
        for r in rows:
            assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, [*want[r.doc_id], 1])
            start += len(r.ids) // 4
        assert len(rows) == len(want)
        few = token_files.read_documents(spark, f"{scratch}/{name}-file", [0, 27, 30, 31]).collect()
        assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in few} == {i: [*want[i], 1] for i in (0, 27, 30)}
    coded = bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert ({r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in coded}
            == {i * 3: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())})
    assert {r.doc_id: r.decoded for r in coded} == {i * 3: t or "" for i, t in enumerate(texts())}
    assert bpe.encode_and_decode(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(empty, path, f"{scratch}/none").count() == 0


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 500, 50)
    ids = np.concatenate([np.concatenate([phrase, rng.integers(0, 500, 9)]) for _ in range(400)] + [np.zeros(999, int)])
    ends = np.append(np.arange(77, len(ids), 77), len(ids))
    symbols, per_document, grammar = token_files.compress(ids, ends)
    assert len(symbols) < len(ids) / 3 and per_document.sum() == len(symbols)
    assert (token_files.expand(symbols, grammar) == ids).all()
    for a, b in ((0, 1), (5, 300), (len(ids) - 3, len(ids)), (70, 70)):
        assert (token_files.ids_between(symbols, grammar, a, b) == ids[a:b]).all()


def test_copies_share_a_shard_unless_they_fill_too_much_of_it(spark):
    rows = [(i, f"text {i // 3} " * (i // 3 % 17), "en", f"s{i % 5}") for i in range(3_000)]
    rows += [(i, "é" * 700, None, None) for i in range(3_000, 3_030)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for limit, spread in ((0.99, False), (0.1, True)):
        placed = {r.doc_id: r for r in shards.assign_shards(table, 4, copies_per_shard=limit).collect()}
        for i, text, _, _ in rows:
            assert (placed[i].size, placed[i].text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert all(len({placed[i + j].shard for j in range(3)}) == 1 for i in range(0, 3_000, 3) if rows[i][1])
        assert (len({placed[i].shard for i in range(3_000, 3_030)}) > 1) == spread


def test_compression_goes_on_until_a_long_passage_is_one_symbol():
    passage = np.random.default_rng(8).integers(0, 40_000, 1_000)
    symbols, _, grammar = token_files.compress(np.tile(passage, 30), np.arange(1_000, 30_001, 1_000))
    assert len(symbols) == 30 and grammar.lengths.max() == 1_000


def test_shards_are_balanced(spark, empty):
    rows = [(i, "copy " * 30 if i % 3 == 0 else f"text {i} " * (i % 17), "en", f"s{i % 5}") for i in range(3_000)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8).collect()
    sizes = collections.Counter()
    slots = collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == 3_000 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(empty, 8).count() == 0


def test_examples_do_not_depend_on_partitions(spark):
    """Made-up labels of 400 different texts of two words, each with a copy, and two texts without words."""
    rows = [(i, f"w{i % 400} again", i % 2) for i in range(800)] + [(900, "", 1), (901, " ", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for n in (1, 7):
        spread = table.repartition(n)
        examples = toxicity.fit_examples(spread.drop("toxic"), table.select("doc_id", "toxic"))
        assert sorted(examples.doc_ids.tolist()) == list(range(400))
        assert examples.silent_rate > 0.8


def test_toxic_words_are_learnt_and_explained(spark, empty):
    """Made-up labels: texts with one of two invented insults are toxic."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        own = [rng.choice(words) for _ in range(30)]
        if i % 5 == 0:
            own[7] = rng.choice(["zorgle", "blarfish"])
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.fit_examples(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    score = toxicity.toxicity(examples)
    got = {r.doc_id: r.t for r in table.select("doc_id", score("text").alias("t")).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300)
    assert all(n % 5 == 0 for n in got[300].neighbours)
    none = toxicity.toxicity(toxicity.fit_examples(empty, table.select("doc_id", "toxic").limit(0)))
    assert all(0 <= r.s <= 1 for r in table.select(none("text")["score"].alias("s")).collect())


def test_texts_are_compared_by_all_their_words(spark, monkeypatch):
    """Made-up labels: each invented insult stands in two toxic texts only."""
    monkeypatch.setattr(toxicity, "DENSE_TERMS", 150)
    monkeypatch.setattr(toxicity, "BLOCK_DOCS", 16)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("mora", "tel", "un", "skirven") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(i, " ".join([*rng.choices(words, k=25), *([f"{'zxqvwjkyhp'[i // 2]}orgle"] if i < 20 else [])]), int(i < 20)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.fit_examples(table.drop("toxic"), table.select("doc_id", "toxic"))
    asked = [" ".join([*rng.choices(words, k=12), f"{c}orgle"]) for c in "zxqvwjkyhp"] + [" ".join(rng.choices(words, k=40)) for _ in range(20)]

    vectors = np.zeros((len(examples.doc_ids), len(examples.terms)))
    vectors[examples.docs, np.repeat(np.arange(len(examples.terms)), np.diff(examples.offsets))] = examples.values
    assert np.allclose((vectors ** 2).sum(axis=1), 1, atol=1e-5)
    index, seen = toxicity.Index(examples), 0
    for lo, _, text, term, weight in toxicity._vectors(asked, examples):
        for i, best, near in index.nearest(text, term, weight):
            own = text == i
            want = vectors[:, term[own]] @ weight[own]
            assert np.allclose(near, np.sort(want)[::-1][:15], atol=2e-5) and np.allclose(want[best], near, atol=2e-5)
            if lo + i < 10:
                assert set(examples.doc_ids[best[:2]]) == {2 * (lo + i), 2 * (lo + i) + 1}
            seen += 1
    assert seen == len(asked)


def test_nearest_vectors_by_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(150, 8)), 2, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    usable = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = collections.defaultdict(list)
    for r in vector_search.search(usable, usable.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 300, 10):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        hits += len({*order} & {*got[q]})
    assert hits >= 0.9 * 150
    assert vector_search.search(usable.limit(0), usable.limit(0)).count() == 0


def test_short_searches_go_on_to_further_leaves():
    rng = np.random.default_rng(6)
    tree = vector_search.fit_tree(rng.normal(size=(400, 4)), leaf_rows=20)
    sizes = np.ones(tree.n_leaves, dtype=np.int64)
    query = rng.normal(size=4)
    assert vector_search.visit_order(tree, query, 2, sizes, 7) == vector_search.visit_order(tree, query, 7)
    assert len(vector_search.visit_order(tree, query, 2, sizes, 10_000)) == tree.n_leaves


def test_thousands_of_blocks_share_few_partitions(docs, monkeypatch):
    removed = lambda **kw: sorted(substring_dedup.remove_repeats(docs, **kw).collect())
    grouped = lambda **kw: sorted(similarity_join.near_duplicates(docs, **kw).collect())
    want = removed(), grouped()
    monkeypatch.setattr(blocks, "MAX_PARTITIONS", 3)
    assert blocks.block_count(blocks.text_bytes(docs), 4) > 2_000
    assert substring_dedup.find_factors(docs, block_bytes=4).rdd.getNumPartitions() == 3
    assert (removed(block_bytes=4), grouped(block_bytes=4)) == want


def test_language_model_keeps_form_counts_when_words_are_passed_on(docs, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 0)
    model, _ = language_model.fit(docs, updates=1)
    assert model.mass.sum() == model.n_tokens > 0


def test_language_model_counts_and_beats_them(spark, docs, empty):
    """Made-up language: every word is followed by one of two others, so context should help."""
    rng = random.Random(2)
    rows, nexts = [], {f"s{i}{'abcdefgh'[i % 8]}": [f"s{j}{'abcdefgh'[j % 8]}" for j in (i * 7 % 40, (i * 11 + 3) % 40)] for i in range(40)}
    for i in range(300):
        word, own = rng.choice(list(nexts)), []
        for _ in range(60):
            own.append(word)
            word = rng.choice(nexts[word])
        rows.append((i, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = language_model.fit(table.where("doc_id < 250"))
    got = language_model.score(table.where("doc_id >= 250"), model, counts).collect()
    assert model.n_tokens == 250 * 61 and all(r.n_known == r.n_tokens == 61 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    seen = collections.Counter(w for i, t in rows[:250] for w in [*t.split(), None])
    for r in got:
        plain = sum(math.log10((seen[w] + 1) / (250 * 61 + len(seen) + 1)) for w in [*rows[r.doc_id][1].split(), None])
        assert r.base_score == pytest.approx(plain)
    odd = {r.doc_id: r.n_tokens for r in language_model.score(docs, model, counts).collect()}
    assert odd == {i * 3: len(words_of(t)) + 1 for i, t in enumerate(texts())}
    assert language_model.score(empty, model, counts).count() == 0
    nothing = language_model.fit(empty)
    assert language_model.score(table, *nothing).where("n_known = 0").count() == 300
