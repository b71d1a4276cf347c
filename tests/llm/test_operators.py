"""Corpus operators against plain re-computations, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drillscope.llm import repeats
from drillscope.llm.contamination import find_leaks, greedy_tiles
from drillscope.llm.packing import pack, packing_patterns, token_pieces
from drillscope.llm.quality import score_quality
from drillscope.llm.repeats import cut_spans, text_without_spans, with_repeated_spans
from drillscope.llm.sharding import shard_documents
from drillscope.llm.simhash import drop_near_copies, fingerprint, near_copies
from drillscope.llm.suffixes import deep_shallow_sort
from drillscope.llm.tokenfiles import read_token_files, write_token_files
from drillscope.llm.tokens import WordTokenizer
from drillscope.llm.toxicity import severity
from drillscope.llm.urls import judge_urls, url_rules
from drillscope.llm.vectors import near_vectors

WORDS = "amber birch cedar delta ember fjord grove haven islet jolly kneel lemon mango noble ocean pearl".split()
DOCS = "doc_id long, text string, doc string, spans string"  # two columns clash with names that operators use


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(words))


def corpus() -> list[tuple]:
    base = prose(1, 60)
    texts = [base, base, base.replace("amber", "AMBER"), prose(2, 40) + base[50:250] + prose(3, 9), "ab" * 300, "é" * 120, "", None, " \n ", prose(4, 9000)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base, None, "y"), (None, None, None, None)]


def encode(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_suffixes_are_sorted_and_ties_known():
    text = np.random.default_rng(3).integers(97, 99, 900).astype(np.uint8)
    starts = np.arange(860)
    order, group = deep_shallow_sort(text, starts, 20)
    found = [text[s:s + 20].tobytes() for s in order]
    assert found == sorted(found)
    assert all((a == b) == (g == h) for a, b, g, h in zip(found, found[1:], group, group[1:]))
    assert deep_shallow_sort(text, np.array([3]), 20)[0].tolist() == [0] and not len(deep_shallow_sort(text, starts[:0], 20)[0])


@pytest.mark.parametrize("rows", [corpus(), []])
def test_repeated_text_is_cut_to_the_byte(spark, rows):
    docs = with_repeated_spans(spark.createDataFrame(rows, DOCS))
    left = text_without_spans(F.col("text"), F.col("spans")).alias("left")
    got = docs.select("doc", "text", cut_spans(F.col("text"), F.col("spans"))["kept"].alias("kept"), left).collect()
    assert len(got) == len(rows)
    assert all(r.left == (None if r.text is None else r.kept.decode("utf-8", "ignore")) for r in got)
    seen, want = set(), {}
    for doc, text in sorted({r[:2] for r in rows if r[0] is not None}):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        want[doc] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert all(r.kept == (want[r.doc] if r.doc is not None else (r.text or "").encode()) for r in got)


def test_near_copies_match_all_pairs(spark):
    rows = corpus()
    got = near_copies(spark.createDataFrame(rows, DOCS)).collect()
    marks = [fingerprint((r[1] or "").encode()) for r in rows]
    component = [r[0] if r[0] is not None else 1 << 40 for r in rows]
    for _ in rows:
        component = [min(c for c, n in zip(component, marks) if (m ^ n).bit_count() <= 4) for m in marks]
    want = sorted((r[0] if r[0] is not None else -1, c) for r, c in zip(rows, component))
    assert sorted((r.doc if r.doc is not None else -1, r.component) for r in got) == want
    kept = [r.doc_id for r in drop_near_copies(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({c for r, c in zip(rows, component) if r[0] == c})
    assert kept.count(None) == 2
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_vectors_link_only_within_a_label(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1),
            (6, [1.0, float("nan")], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0, 0.0], 1), (9, [0.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec: (r.links, r.component, r.kept) for r in near_vectors(table, cells=2).collect()}
    assert got == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False), **{i: (0, i, True) for i in range(3, 10)}}


def test_pieces_round_trip_and_fill_sequences(spark):
    rows = corpus()[:10]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(token_pieces(spark.createDataFrame(rows, DOCS), path, 64), 64).collect()
    for doc, text, *_ in rows:
        own = sorted((r for r in packed if r.doc == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*encode("byte_bpe_50k.json", text), 0]
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all((b[0], b[1]) in ((a[0], a[1] + a[2]), (a[0] + 1, 0)) for a, b in zip(places, places[1:]))
    assert max(o + n for _, o, n in places) <= 64
    assert sorted(packing_patterns({3: 2, 2: 2, 1: 1}, 5)) == [((1,), 1), ((3, 2), 2)]


def test_token_files_hold_the_corpus_in_order(spark, tmp_path):
    rows = corpus()[:10]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "files"), path, 1, size=16)
    got = sorted(read_token_files(files, str(tmp_path / "files")).collect())
    start = 0
    for row, (doc, text, *_) in zip(got, rows, strict=True):
        ids = [*encode("word_bpe_49k.json", text), 1]
        assert (row.doc, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc, start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_gets_the_ids_of_the_library(name):
    texts = [f"a{c}. b{c}..\n{c}c {c} ({c}){c}\nx\n{c} {c}a,{c}" for c in map(chr, range(0x3400)) if c.isprintable() or c.isspace()]
    texts += ["", " a", "  a", "a  b   c", "\n\n a\t b \n", "<|endoftext|> BİLGİ.", "don't. it's,x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, offsets = WordTokenizer(path).encode(pa.array(texts))
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in want]


def test_known_words_are_not_encoded_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path)
    tokenizer.encode(pa.array(["amber birch, cedar.\ndelta"]))
    monkeypatch.setattr(tokenizer, "_encode", lambda texts: pytest.fail(f"encoded again: {texts}"))
    text = "Delta, BIRCH.\nCedar amber"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_reordered_benchmark_item_is_found(spark):
    item = prose(9, 30).split()
    texts = [" ".join(item[15:] + ["between"] + item[:15]), " ".join(item[:12]), prose(10, 500), "", None, " ".join(item[::-1])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "a b c d e f")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(0, 7, 1.0)]
    assert greedy_tiles(np.array([1, 2, 3, 9, 4, 5], np.uint64), np.array([4, 5, 1, 2, 3], np.uint64), 2) == [(3, 0, 2), (2, 4, 0)]


def test_leaks_match_all_pairs(spark):
    chosen = random.Random(8)
    passage = prose(20, 8)
    items = [(1, " ".join([passage] * 3)), (2, prose(21, 30)), (2, prose(22, 12)), (3, prose(23, 5)), (4, prose(24, 40)), (4, prose(24, 40))]
    texts = [f"{passage} x {passage} y {passage}", f"{passage} x {passage}", None, ""]
    for _ in range(60):
        parts = [text.split() for _, text in chosen.sample(items, 2)]
        cuts = [p[(at := chosen.randrange(len(p))):at + chosen.randrange(3, 40)] for p in parts * 2]
        texts.append(f" {prose(chosen.randrange(99), 3)} ".join(" ".join(c) for c in cuts))
    names = {w: i + 1 for i, w in enumerate(sorted({w for t in [*texts, *(t for _, t in items)] for w in (t or "").split()}))}
    coded = [np.array([names[w] for w in (t or "").split()], np.uint64) for t in texts]
    want = []
    for item, text in set(items):
        words = np.array([names[w] for w in text.split()], np.uint64)
        for doc, own in enumerate(coded):
            share = sum(n for n, _, _ in greedy_tiles(own, words, 5)) / len(words)
            want += [(doc, item, share)] if share >= 0.8 else []
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], "x", "y"), (None, texts[0], None, None)],
                                 "doc_id long, text string, item string, key string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) > 20 and sorted(map(tuple, found.collect())) == sorted(want)
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert find_leaks(docs.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12?q", "https://notorg/x", "https://x.org", "no scheme", None, "ftp://ads.b.com/x/banner/1"]
    rules = url_rules(spark, {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "ads.*/banner": "block"})
    got = judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules).collect()
    assert {r.id: (r.rule, r.verdict) for r in got} == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 6: ("ads.*/banner", "block"),
                                                       **{i: (None, "allow") for i in range(2, 6)}}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = [(i, prose(i, i % 5), "x", None) for i in range(2000)] + [(None, None, None, None)] * 2
    got = shard_documents(spark.createDataFrame(rows, DOCS), 8).collect()
    assert len(got) == len(rows) and all(r.grown_shard in (r.shard, 8) for r in got)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 150 < len(slots) < 350
    assert all(r.text_crc32 == zlib.crc32((rows[r.id][1]).encode()) for r in got if r.id is not None)


def test_classifiers_learn_held_out_labels(spark):
    rows = [(i, prose(i, 60) + (" rotten vile" if i % 4 == 0 else ""), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad), int(not bad)) for i, _, bad in rows if i % 3], "doc_id long, toxic int, quality int")
    judged = {r.doc_id: r.found for r in docs.select("doc_id", severity(docs, labels).alias("found")).collect()}
    scores = {r.doc: r.score for r in score_quality(docs, labels).collect()}
    held = [(i, bad) for i, _, bad in rows if i % 3 == 0]
    assert np.mean([judged[i].toxic == bad for i, bad in held]) > 0.95 and np.mean([(scores[i] < 0.5) == bad for i, bad in held]) > 0.95
    assert not judged[600].toxic and 0 <= scores[600] == scores[601] <= 1


def _runs_to_cut(texts: list[str]) -> pa.RecordBatch:
    """Texts with all their runs, as if every bucket were shared."""
    column = pa.array(texts)
    bucket, row, start, n = repeats._runs(*repeats.utf8_buffer(column), 100)
    runs = [[{"at": int(s) << repeats.RUN_BITS | int(k), "bucket": int(b >> np.uint64(16)), "large": False}
             for b, r, s, k in zip(bucket, row, start, n) if r == i] for i in range(len(texts))]
    return pa.record_batch({"doc": pa.array(range(len(texts)), pa.int64()), "text": column, "runs": runs})


def test_cutting_runs_leaves_no_memory_behind():
    rng = random.Random(5)
    batch = _runs_to_cut(["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(20)])
    cut = repeats._cut_runs(100)
    rows = sum(len(b) for b in cut([batch]))
    before = sys.getallocatedblocks()
    for _ in range(10):
        list(cut([batch]))
    assert rows > 1000 and sys.getallocatedblocks() - before < rows


def test_only_runs_that_meet_in_a_bucket_are_sorted_before_they_are_sent(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=600)) for _ in range(8)]
    sizes = []
    monkeypatch.setattr(repeats, "_repeated", lambda text, starts, length, own=repeats._repeated: sizes.append(len(starts)) or own(text, starts, length))
    for batch, most in ((_runs_to_cut(texts), 0), (_runs_to_cut([*texts, texts[3]]), 2 * 501)):
        sizes.clear()
        list(repeats._cut_runs(100)([batch]))
        assert sum(sizes) == most
