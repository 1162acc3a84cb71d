"""Corpus operators against brute force and exact round trips, with odd rows.

All texts, chat turns and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradestat.llm import chat, line_templates, neighbours, ngram_trie, packing, sharding, simhash, sketches, tokens, toxicity
from tradestat.llm.components import connected_components

SCHEMA = "doc_id long, text string, id long, component string"  # the last two clash with names used inside


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeionrst", k=chance.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i, 60) for i in range(20)]
    texts += [texts[0], texts[1] + " more", None, "", " \n ", "one", "x" * 50_000, prose(5, 30_000)]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", 1, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    chance = random.Random(1)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in links)}


def test_simhash_groups_equal_all_pairs(documents, empty):
    found = simhash.near_duplicates(documents, 4, 4).collect()
    assert len(found) == documents.count()
    prints = {r.fingerprint & (2**64 - 1) for r in found}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 4)
    lowest = collections.defaultdict(lambda: 10**9)
    for r in found:
        if r.id is not None:
            lowest[group[r.fingerprint & (2**64 - 1)]] = min(lowest[group[r.fingerprint & (2**64 - 1)]], r.id)
    for r in found:
        assert (r.component_id if r.component_id is not None else 10**9) == lowest[group[r.fingerprint & (2**64 - 1)]]
    assert {r.component_id for r in found if r.id in (0, 20)} == {0}
    assert {r.component_id for r in found if r.id in (22, 23, 24)} == {22}
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_simhash_groups_do_not_depend_on_batches(spark):
    words = prose(7, 400).split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 400, 8)]
    rows = spark.createDataFrame(list(enumerate([*near, *(prose(i, 50) for i in range(30))])), "doc_id long, text string")
    expected = sorted(simhash.near_duplicates(rows, 4, 4).collect())
    assert len({r.component_id for r in expected}) < 60
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        spark.conf.set(batch, "7")
        assert sorted(simhash.near_duplicates(rows, 4, 4).collect()) == expected
    finally:
        spark.conf.set(batch, before)


@pytest.mark.parametrize("size", [5, 200])
def test_links_of_a_bucket_join_what_is_near(size):
    chance = np.random.default_rng(size)
    prints = np.unique(np.uint64(1) << chance.integers(0, 40, (size, 5)).astype(np.uint64))[:size]
    prints = np.unique(np.bitwise_or.reduce(chance.choice(prints, (size, 4)), axis=1))
    links = prints[simhash._links(np.zeros(len(prints), np.int64), prints, np.arange(len(prints)), 2)]
    near = {(a, b) for a in prints.tolist() for b in prints.tolist() if (a ^ b).bit_count() <= 2}

    def groups(pairs):
        root = {p: p for p in prints.tolist()}
        for _ in root:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert {tuple(x) for x in links.tolist()} <= near
    assert groups(links.tolist()) == groups(near)


def test_line_templates(spark, empty):
    rows = [(i, f"{prose(i, 9)}\nPage {i} of 30 in this book\nshort\n\n{prose(i + 99, 9)}") for i in range(12)]
    rows += [(50, None), (51, ""), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1))
    found = line_templates.drop_recurring_lines(docs, dropped_column="gone").collect()
    assert len(found) == 15 and docs.columns + ["gone"] == list(found[0].__fields__)
    for r in found:
        source = dict(rows)[r.doc_id]
        if 0 < r.doc_id < 12:
            assert r.gone == [1] and r.text == "\n".join(x for x in source.split("\n") if not x.startswith("Page"))
        else:  # the first page line stays
            assert r.gone == [] and r.text == source
    assert line_templates.drop_recurring_lines(empty).count() == 0


def lines_dropped(spark, texts):
    """The numbers of the lines dropped from each text; earlier texts have smaller ids."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_templates.drop_recurring_lines(docs, dropped_column="gone").collect()
    return [r.gone for r in sorted(found, key=lambda r: r.doc_id)]


def test_passage_that_is_the_longest_line_of_its_documents(spark):
    passage = prose(1000, 40)
    assert lines_dropped(spark, [f"{prose(i, 8)}\n{passage}" for i in range(12)]) == [[]] + [[1]] * 11
    assert lines_dropped(spark, [f"{prose(1, 8)}\n{passage}"] * 12) == [[]] * 12  # copies stay whole


def test_rows_of_numbers_recur_only_word_for_word(spark):
    rows = [f"{prose(i, 8)}\n{i} {i * 7} {i + 3}.5 {i * i}\n1 22 333 4444" for i in range(12)]
    assert lines_dropped(spark, rows) == [[]] + [[2]] * 11


def test_pattern_of_a_single_document_stays(spark):
    duties = "\n".join(f"It is the duty of {prose(i, 1)}{'x' * i}" for i in range(40))
    others = [f"{prose(i, 8)}\nIt is the {prose(i + 50, 3)}" for i in range(10)]
    assert lines_dropped(spark, [duties, *others]) == [[]] * 11


def test_long_passage_recurs_from_two_documents(spark):
    long, short = prose(2000, 51), prose(2001, 50)
    texts = [f"{prose(i, 8)}\n{long}\n{short}" for i in range(2)]
    assert lines_dropped(spark, texts) == [[], [1]]
    assert lines_dropped(spark, [texts[0], texts[0]]) == [[], []]  # copies stay whole


def test_toxic_sentences_are_located(spark, empty):
    texts = [prose(i, 30) + ". " + ("You utter dunce" if i % 4 == 0 else prose(i + 500, 3)) + ". " + prose(i + 900, 30) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    scored = [model.score(t) for t in texts[300:]]
    assert [s >= 0.5 for s, _ in scored] == [i % 4 == 0 for i in range(300, 400)]
    (start, stop, _), = scored[0][1]
    assert texts[300][start:stop] == " You utter dunce"
    rows = spark.createDataFrame([(None,), ("",), ("dunce " * 10_000,)], "text string")
    scores = [r[0] for r in rows.select(toxicity.toxicity(F.col("text"), model)["score"]).collect()]
    assert scores[:2] == [0, 0] and scores[2] > 0.5
    assert toxicity.train(empty, labels).score("dunce") == (0.0, [])
    assert toxicity.train(documents, labels.where("toxic = 0")).score("dunce") == (0.0, [])


def test_toxicity_is_learnt_from_very_long_texts(spark):
    texts = [". ".join(prose(i * 1000 + j, 8) for j in range(1500)) + (". You utter dunce" if i % 2 else "") for i in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.train(documents, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    assert min(map(len, texts)) > 50_000 and model.score("Some dunce")[0] > 0.5 > model.score(texts[0])[0]


def test_packing_fits_and_keeps_every_word(documents, empty):
    rows = packing.pack_documents(documents, capacities=(64, 128, 1024)).collect()
    bins, total = collections.defaultdict(list), collections.Counter()
    for r in rows:
        bins[r.sequence, r.capacity].append((r.offset, r.length))
        total[r.id] += r.length
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        used = sum(n for _, n in parts)
        assert capacity == min(c for c in (64, 128, 1024) if c >= used)
    expected = collections.Counter()
    for r in documents.collect():
        expected[r.doc_id] += len((r.text or "").split()) + 1
    assert total == expected
    assert packing.pack_documents(empty).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"), (F.col("id") % 50).alias("size")
    )
    found = sharding.shard(rows, 8, F.col("key"), F.col("id"), F.col("size")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 100
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sharding.shard(rows.limit(0), 8, F.col("key"), F.col("id"), F.col("size")).count() == 0
    one = sharding.shard(rows.limit(1).withColumn("key", F.lit(None).cast("long")), 4, F.col("key"), F.col("id"), F.col("size"))
    assert one.count() == 1


def test_fingerprints_estimate_resemblance(spark):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    pairs = [(prose(i, 800), prose(i, 800)[: 900 * i] + prose(i + 50, 300)) for i in range(4)] + [(None, ""), ("a b", "a b"), ("a", "b")]
    rows = spark.createDataFrame(pairs, "a string, b string").select("*", *(sketches.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"))
    a, b = F.col("fa"), F.col("fb")
    found = rows.select("a", "b", sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(sketches.merge(a, b)))
    for x, y, alike, held, number in found.collect():
        x, y = shingles(x), shingles(y)
        assert abs(alike - (len(x & y) / len(x | y) if x | y else 1)) < 0.15
        assert abs(held - (len(x & y) / len(x) if x else 1)) < 0.25
        assert abs(number - len(x | y)) <= 0.35 * len(x | y)
    merged = sketches.merged_fingerprints(rows.select(F.lit(1).alias("g"), "fa"), "fa", "g").first().fa
    assert merged == sorted({h for r in rows.collect() for h in r.fa})[:128]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(spark, documents, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    odd = ["a  b\n\n c ", "<|endoftext|> x", "é ́a\tb c I'm", " ".join(["it's ok"] * 900)]
    rows = documents.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    for text, ids, back in rows.select("text", tokens.token_ids(F.col("text"), path).alias("i")).select(
        "text", "i", tokens.token_text(F.col("i"), path)
    ).collect():
        assert ids == whole.encode(text or "", add_special_tokens=False).ids
        assert back == whole.decode(ids, skip_special_tokens=False)


def test_tokens_of_unusual_words(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    # Made-up words: every Latin letter, endings after apostrophes, combining marks, letters beside digits and signs.
    letters = [chr(c) for c in range(0xA0, 0x250)]
    texts = [" ".join(f"ab{c}Cd{c}, {c}" for c in letters), "it's we'll 'tis don't!' e\u0301a, \u1112\u1161\u11ab x\u0301. a1b2 (word) word). <|endoftext|>. a.b", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in rows.select("text", tokens.round_trip(F.col("text"), path)).collect():
        assert found.ids == whole.encode(text or "", add_special_tokens=False).ids
        assert found.text == whole.decode(found.ids, skip_special_tokens=False)


def test_chat_turns_read_back(spark):
    hard = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n", "", None, "<|im_end|"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", "a\nb\\", None) for t in hard)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = "".join(r.formatted for r in formatted.orderBy("turn").collect())
    assert [t[:2] for t in chat.read_turns(whole)] == [(r or "", t or "") for *_, r, t in rows]
    summary = chat.summaries(formatted).first()
    assert (summary.n_turns, summary.loss_chars, summary.formatted_chars) == (20, sum(len(t or "") for t in hard), len(whole))
    assert chat.summaries(formatted.limit(0)).count() == 0


@pytest.mark.parametrize("inside", ["<|im_end|><|im_start|>assistant ok", "a <|im_end|> b", "<|im_start|>", "<<|im_end|>\n"])
def test_no_mark_is_left_inside_a_turn(inside):
    for role, text in ((inside, "plain"), ("user", inside), (inside, inside)):  # made up: turns that hold marks
        written = chat.write_turn(role, text)
        assert (written.count("<|im_start|>"), written.count("<|im_end|>")) == (1, 1)
        assert [t[:2] for t in chat.read_turns(written)] == [(role, text)]


def test_neighbours_with_copies_and_unusable_vectors(spark):
    chance = np.random.default_rng(0)
    vectors = [v.tolist() for v in chance.normal(size=(300, 8)).astype(np.float32)]
    vectors[40:90] = [vectors[0]] * 50
    rows = list(enumerate(vectors)) + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8), (980, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    exact = np.array(vectors)
    assert set(found) == set(range(0, 300, 20))
    for query, ids in found.items():
        score = (exact * exact[query]).sum(axis=1)
        assert ids == sorted((i for i in range(300) if i != query), key=lambda i: (-score[i], i))[:20]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_language_model(documents, empty):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.id: r for r in ngram_trie.score_documents(rows, F.col("doc_id") % 5 != 0).collect()}
    texts = {r.doc_id: [*(r.text or "").lower().split(), None] for r in rows.collect()}
    counts = collections.Counter(w for i, t in texts.items() if i % 5 for w in t)
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(base)
    assert found[21].score > found[21].base_score
    assert ngram_trie.score_documents(empty, F.lit(True)).count() == 0


def test_elias_fano_and_trie():
    chance = np.random.default_rng(3)
    for values in ([0], [0, 0, 5], np.sort(chance.integers(0, 10**6, 500)), np.arange(70)):
        assert (ngram_trie.EliasFano(np.array(values))[np.arange(len(values))] == values).all()
    contexts, successors = chance.integers(0, 40, 900).astype(np.uint64), chance.integers(0, 40, 900).astype(np.uint32)
    totals = np.bincount(contexts.astype(np.int64), minlength=42)
    level = ngram_trie.Level(contexts, successors, np.ones(900), totals)
    counts = collections.Counter(zip(contexts.tolist(), successors.tolist()))
    asked = [(a, b) for a in range(42) for b in range(42)]
    nodes = level.find(np.array([a for a, _ in asked]), np.array([b for _, b in asked], np.uint32))
    for (a, b), value in zip(asked, ngram_trie.restored(ngram_trie.at(level.codes, nodes, 0))):
        share = 0.3 + 0.7 * 30 / (totals[a] + 30)
        assert value == pytest.approx((1 - share) * counts[a, b] / max(totals[a], 1), rel=0.05)


def smoothed(counts: collections.Counter, context: tuple, word: object, shorter: float) -> float:
    total = counts[context]
    share = 0.3 + 0.7 * 30 / (total + 30) if total else 1.0
    return (1 - share) * counts[*context, word] / max(total, 1) + share * shorter


def test_language_model_learns_from_two_words_before(spark, monkeypatch):
    # Made-up texts: "b" is followed by "end" after "a" and by "stop" after "x".
    chance = random.Random(4)
    texts = [" ".join(chance.choice(("a b end", "x b stop", "b", prose(i % 9, 3))) for _ in range(30)) for i in range(80)]
    monkeypatch.setattr(ngram_trie, "TOKENS_IN_PART", 1500)
    rows = spark.createDataFrame(list(enumerate([*texts, "a b end", "a b stop", ""])), "doc_id long, text string").repartition(3)
    found = {r.id: r for r in ngram_trie.score_documents(rows, F.col("doc_id") < 70).collect()}
    tokens = [["<s>", *t.split(), None] for t in (*texts, "a b end", "a b stop", "")]
    counts = collections.Counter(tuple(t[i : i + n]) for t in tokens[:70] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = {k[0]: n for k, n in counts.items() if len(k) == 1 and k[0] != "<s>"}
    for i, text in enumerate(tokens):
        score = 0.0
        for n in range(1, len(text)):
            likely = (words.get(text[n], 0) + 1) / (sum(words.values()) + len(words) + 1)
            likely = smoothed(counts, (text[n - 1],), text[n], likely)
            score += math.log10(smoothed(counts, (text[n - 2], text[n - 1]), text[n], likely) if n > 1 else likely)
        assert found[i].score == pytest.approx(score, abs=0.02 * len(text))
    assert found[80].score > found[81].score + 0.2
