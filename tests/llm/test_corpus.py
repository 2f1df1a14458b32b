"""Corpus operators against brute force, round trips and held-out labels, on
small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import io
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankmart.llm import chat, decontamination, mixing, near_duplicates, sharding, token_counts, toxicity, vectors, warc

DOCS = "doc_id long, text string, source string, label string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "w " * 30_000)]
    base = prose(rng, 120)
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(120), i % 6):
            words[at] = f"x{i}"
        rows.append((10 + i, " ".join(words)))
    rows += [(100 + i, " ".join(prose(rng, 50))) for i in range(20)]
    rows += [(200 + i, rows[7][1]) for i in range(15)]
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in rows], DOCS).repartition(4).cache()


def words_of(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, words, percent):
    sets = {r.doc_id: words_of(r.text, words) for r in docs.collect()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if v == high else v for k, v in group.items()}
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent", "short"), [(3, 85, 852), (5, 80, 802)])
def test_extended_copies_just_above_the_threshold_are_linked(spark, words, percent, short):
    text = [f"w{i}" for i in range(1000 + words - 1)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:short + words - 1])), (3, " ".join(text[:percent * 10 + words - 2]))]
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows[:2], "doc_id long, text string"), words=words, percent=percent)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out.collect()} == {(1, 1000, 1), (2, short, 1)}
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows[::2], "doc_id long, text string"), words=words, percent=percent)
    assert {(r.doc_id, r.component_id) for r in out.collect()} == {(1, 1), (3, 3)}


@pytest.mark.parametrize("sent", [decontamination.BROADCAST_ROWS, 0])
def test_contained_items_equal_brute_force(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", sent)
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = {1: " ".join(texts[10].split()[20:50]), 2: None, 3: "", 4: " ".join(texts[100].split()[5:25] + ["new"] * 9), 5: "One"}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {(d, i) for d, t in texts.items() for i, x in items.items()
            if (k := words_of(x, 5)) and 100 * len(k & words_of(t, 5)) >= 80 * len(k)}
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, bench).collect()}
    assert got == want and len(want) > 10


def test_contaminated_documents_without_a_key_are_dropped(spark):
    item = "one two three four five six seven"
    rows = [(None, f"so {item} it is"), (None, "clean text of some more words"), (None, None), (1, item), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {tuple(r) for r in decontamination.drop_contaminated(docs, bench).collect()} == {rows[1], rows[2], rows[4]}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, bench).collect()} == {(None, 1), (1, 1)}


def test_token_counts_equal_the_tokenizer(spark):
    texts = [None, "", " ", "it's  I'LL\n\n\tgo ", "a<|endoftext|> b", "x" * 3000, "日本 ½ ü\x1c", "1² ࢏"]
    tokenizer = Tokenizer.from_file(token_counts.default_tokenizer())
    rows = token_counts.with_token_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.n_tokens for r in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_archives_round_trip(spark):
    long = "é<p>" * 400
    pages = [(1, "http://a/1 2", long), (2, None, long), (3, "http://b", None), (4, "http://b", "x"), (5, "http://b", "x"), (9, "u", long)]
    out = warc.read_warc(warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact) for r in out}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if i in (1, 2) else "response", 9 if i in (1, 2) else None, True) for i, _, h in pages}
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(warc.record(1, "u", b"cut short", None, "2026-01-01T00:00:00Z")[:-9])))


def test_archived_pages_without_a_key_and_with_large_keys(spark):
    large = 2 ** 60 + 1
    pages = [(None, "u", "no key"), (large, "u", "x" * 2000), (large - 1, "u", "x" * 2000), (None, "v", "x" * 2000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    out = warc.read_warc(warc.write_warc(table)).collect()
    assert sorted((str(r.page_id), r.url, r.refers_to, r.payload_bytes, r.intact) for r in out) == sorted(
        (str(i), u, large if i == large - 1 else None, len(h), True) for i, u, h in pages)


def test_rows_under_one_key_are_ranked_in_parts(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("n"),
                                    F.create_map("id", "id").alias("m"), F.lit("old").alias("shard"))
    assert max(sharding.placed_rows(rows, "doc_id")[2].values()) < 100
    got = sharding.shard(rows, shards=7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert sorted(r.n for r in got) == list(range(6000)) and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_are_even_and_stable(docs):
    rows = sharding.shard(docs, shards=8).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert len(rows) == docs.count() and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(docs.limit(0)).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.shard(rows, shards=n).collect()} for n in (8, 9))
    # A ninth has to move in any case.
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)


def test_mix_comes_near_its_targets(docs):
    sized = docs.where("doc_id != 6").withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix(sized, size=F.col("size")).collect()
    largest = max(r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].mix_source_size
        assert abs(sum(r.size * r.mix_copies for r in own) - own[0].mix_target) <= 2 * largest
    assert len(rows) == sized.count() and {r.mix_copies for r in rows} <= {0, 1, 2}
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sent", [mixing.BROADCAST_SOURCES, 0])
def test_mix_equals_the_sorted_list_cut_at_the_budget(docs, monkeypatch, sent):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", sent)
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(17), "doc_id").alias("place")).collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    size = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    target, left, budget = {}, set(sources), 1.5 * sum(size.values())
    while over := {s for s in left if budget * weight[s] / sum(weight[x] for x in left) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in over}
        left, budget = left - over, budget - sum(2 * size[s] for s in over)
    target |= {s: budget * weight[s] / sum(weight[x] for x in left) for s in left}
    sent_words, queue = dict.fromkeys(sources, 0), []
    for _ in range(2):
        for r in sorted(rows, key=lambda r: r.place % 2 ** 64):
            sent_words[r.source] += r.size
            queue.append((sent_words[r.source] / target[r.source], r.doc_id, r.size))
    taken, words = dict.fromkeys((r.doc_id for r in rows), 0), 0
    for _, same in groupby(sorted(queue), key=lambda q: q[0]):
        same = list(same)
        words += sum(q[2] for q in same)
        if words > sum(target.values()) * (1 + 1e-12):
            break
        for q in same:
            taken[q[1]] += 1
    got = mixing.mix(docs).collect()
    assert {r.doc_id: r.mix_copies for r in got} == taken
    assert all(r.mix_target == pytest.approx(target[r.source]) for r in got)


@pytest.mark.parametrize(("cell", "block"), [(8_000, 8_000), (30, 7)])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    x = [list(map(float, v)) for v in np.repeat(rng.normal(size=(20, 16)), 5, axis=0) + rng.normal(size=(100, 16)) * 0.15]
    x += [x[0], None, [0.0] * 16, [float("nan")] * 16, [], [1.0]]
    rows = vectors.linked_vectors(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(x[:101]) / np.linalg.norm(x[:101], axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    assert {r.vec_id: r.n_links for r in rows} == dict(enumerate(linked.sum(axis=1) - 1)) | {i: 0 for i in range(101, 106)}
    reached = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert {r.vec_id: r.component_id for r in rows} == dict(enumerate(reached.argmax(axis=1))) | {i: i for i in range(101, 106)}


def test_no_link_is_lost_between_cells_of_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 100)
    rng = np.random.default_rng(5)
    spread = np.where(np.arange(384) < 12, 1, 0.02)
    base = rng.normal(size=(500, 384)) * spread
    x = np.concatenate([base, base + rng.normal(size=base.shape) * spread * 0.4])
    rows = vectors.linked_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert {r.vec_id: r.n_links for r in rows} == dict(enumerate((unit @ unit.T >= 0.9).sum(axis=1) - 1))


def best_segments(scores, start=0):
    """The best run of scores, and the same for what lies on either side."""
    total, a, b = max(((sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if total <= 0:
        return []
    return best_segments(scores[:a], start) + [(start + a, start + b - 1, total)] + best_segments(scores[b:], start + b)


@pytest.mark.parametrize("seed", range(20))
def test_segments_equal_brute_force(seed):
    rng = random.Random(seed)
    hits = [(i, rng.uniform(-1, 1)) for i in range(30) if rng.random() < 0.5]
    scores = [dict(hits).get(i, -0.1) for i in range(30)]
    got, want = toxicity.segments(hits, 0.1), best_segments(scores)
    assert [s[:2] for s in got] == [s[:2] for s in want] and [s[2] for s in got] == pytest.approx([s[2] for s in want])


def test_toxic_passages(spark):
    # Made-up texts; "vexwort" stands for an insult.
    rng = random.Random(3)
    rows = [(i, " ".join(prose(rng, 60) + ["vexwort", "Vexworts"] * (i % 4 == 0) + prose(rng, 60)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(999, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    for r in toxicity.with_toxicity(docs, model).where("doc_id >= 300").collect():
        assert (r.toxicity.score >= 0.5) == bool(r.toxic)
        assert all("vexwort" in r.text[p.start:p.end] for p in r.toxicity.passages)


def test_reply_trees_read_back(spark):
    # Made-up turns, with the template's own control strings in them.
    rows = [(1, 1, None, "user", "a </turn>\n<turn x>"), (1, 2, 1, "assistant", "<\\/turn> b"), (1, 3, 1, "assistant", None),
            (1, 4, 3, "user>\n", "c"), (2, 1, 2, "user", "circle"), (2, 2, 1, "user", "circle"), (3, 1, 7, "assistant", "é")]
    out = chat.format_conversations(spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string"))
    got = {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.learned) for r in out.select(
        "tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert got == {(1, 2): ([("user", rows[0][4]), ("assistant", rows[1][4])], rows[1][4]),
                   (1, 4): ([("user", rows[0][4]), ("assistant", ""), ("user>\n", "c")], ""), (3, 1): ([("assistant", "é")], "é")}


def test_best_branches_of_a_tree(spark):
    # Made-up turns: three answers to one question, the second of which goes on.  Leaves 4 and 5 tie at a mean of 4.
    rows = [(1, None, "user", "q", None), (2, 1, "assistant", "poor", 1.0), (3, 1, "assistant", "good", 8.0), (4, 3, "user", "thanks", 4.0),
            (5, 1, "assistant", "as good", 8.0)]
    tree = spark.createDataFrame(rows, "id long, parent long, role string, text string, score double").withColumn("tree", F.lit(1))
    got = {n: {(r.branch, r.leaf) for r in chat.format_conversations(tree, score="score", branches=n).collect()} for n in (1, 2, 9)}
    assert got == {1: {(1, 4)}, 2: {(1, 4), (2, 5)}, 9: {(1, 4), (2, 5), (3, 2)}}


def test_messages_without_a_tree_form_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (4, 0, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.conversation_digests(turns).collect()} == {(None, 2, 1), (4, 1, 0)}
    trees = turns.select(F.col("conv_id").alias("tree"), F.col("turn").alias("id"), (F.col("turn") - 1).alias("parent"), "role", "text")
    assert {(r.tree, r.leaf, r.branch) for r in chat.format_conversations(trees, branches=1).collect()} == {(None, 1, 1), (4, 0, 1)}
