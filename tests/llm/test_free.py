"""Fingerprint groups, archives, token files, packing, digests and toxicity on made-up rows."""

import base64
import hashlib
import math
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tabulon.llm import digests, packing, simhash, token_files, toxicity, warc
from tabulon.llm.components import component_labels
from tabulon.llm.elias_fano import EliasFano
from tabulon.llm.queries import tokenizer_file
from tabulon.llm.tokens import encoder
from tabulon.session import fresh_path

ODD = [None, "", "  \n", "Don't THE's we'll 12 3a b4 x_y", "<|endoftext|> a<|startoftext|>b", "é É İx ΣΣ\xa0x y \x1c z\x85q",
       "naïve… œuvre “q” 日本語 텍스트", "a​b ﬁn ²³½", "The,, the.the --x-- 's 't", "word " * 9000]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_python():
    assert [simhash.fingerprint(t) for t in ODD] == [plain_fingerprint(t) for t in ODD]


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(max_bits):
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 63, 300, np.uint64)
    right = np.concatenate([left[:100] ^ (np.uint64(1) << np.uint64(k)) for k in range(3)] + [left[:50] ^ np.uint64(0b10110100)])
    want = {(i, j) for i, a in enumerate(left.tolist()) for j, b in enumerate(right.tolist()) if (a ^ b).bit_count() <= max_bits}
    assert {tuple(p) for part in simhash.near_pairs(left, right, max_bits) for p in part.tolist()} == want


def test_links_connect_large_buckets(spark):
    random.seed(2)
    values = {random.getrandbits(64) for _ in range(50)}
    for v in list(values):
        for _ in range(12):
            v ^= 1 << random.randrange(40)
            values.add(v)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame([(v,) for v in values], "fp bigint")
    got = {r.node: r.label for r in component_labels(simhash.links(rows, 2, block=8)).collect()}
    root = {v: v for v in values}

    def top(v):
        return v if root[v] == v else top(root[v])

    for a, b in combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and top(a) != top(b):
            root[max(top(a), top(b))] = min(top(a), top(b))
    assert {v: got.get(v, v) for v in values} == {v: top(v) for v in values}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d", "x"), (3, "A b c d", "x"), (9, None, "x"), (8, "", "x"), (7, "other words here", "x"),
                                  (7, "other words here", "x"), (None, "no id at all", "x")], "doc_id bigint, text string, fp string")
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8", "None"]


def test_group_columns_may_have_any_name(spark):
    rows = [(1, "a b c d", 1, "x", 2), (1, "quite another text", 1, "x", 2), (2, "a b c d", 1, "x", 2), (2, "a b c d", 1, "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, later int, often string, row int")
    assert sorted(map(tuple, simhash.first_of_groups(docs).collect())) == rows[:2]
    assert simhash.first_of_groups(docs.limit(0)).collect() == []



def test_an_id_with_two_texts_is_judged_text_by_text(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x"), (7, "A b c d", "x"), (7, "other words here", "x"), (9, "Other words here", "x"),
                                  (5, "one more text", "x"), (5, "quite another thing", "x"), (5, "One more text", "x")],
                                 "doc_id bigint, text string, fp string")
    kept = sorted((r.doc_id, r.text.lower()) for r in simhash.first_of_groups(docs).collect())
    assert kept == [(3, "a b c d"), (5, "one more text"), (5, "quite another thing"), (7, "other words here")]


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert {r.label for r in component_labels(links).collect()} == {0}


def test_archives_return_payloads_that_hold_marks(spark):
    mark = "WARC/1.0\r\n"
    pages = ["a" + mark + "b", mark, "", None, mark + mark + "Content-Length: 5\r\n\r\nabcde\r\n\r\n" + mark, "x" * 300,
             mark + "Content-Length: 0\r\n\r\n\r\n\r\n" + mark + "Content-Length: 3\r\n\r\nabc", "\r\n\r\n", "é" * 50] * 8
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # records run across splits
    try:
        path = fresh_path(spark, "warc-test")
        warc.write_warc(spark.createDataFrame([(i, "u\r\n", x) for i, x in enumerate(pages)],
                                              "page_id bigint, url string, html string").repartition(3), path)
        records = warc.mark_revisits(warc.read_warc(spark, path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    name = lambda i: f"<urn:page:{i}>"
    assert {r.record_id: bytes(r.payload).decode() for r in records} == {name(i): x or "" for i, x in enumerate(pages)}
    assert len(records) == len(pages)
    for r in records:
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
        same = min(name(i) for i, x in enumerate(pages) if (x or "") == bytes(r.payload).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.record_id else ("revisit", same))


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [2 ** 64 - 1], list(range(0, 90_000, 7)), [1, 1, 2, 3, 2 ** 40, 2 ** 40]])
def test_elias_fano_round_trip(values):
    found = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert found.all().tolist() == values
    assert [found.select(i) for i in range(0, len(values), 97)] == values[::97]


def true_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD]


def test_word_encoder_equals_the_tokenizer():
    with open(tokenizer_file(), encoding="utf-8") as f:
        words = encoder(f.read())
    for _ in range(2):
        assert [[*x.tolist(), 1] for x in words.encode(ODD)] == true_ids()


def test_token_files_round_trip(spark):
    ids = true_ids()
    path = fresh_path(spark, "token-test")
    docs = spark.createDataFrame([(i * 1000 - 3000, t) for i, t in enumerate(ODD)], "doc_id bigint, text string")
    token_files.write_token_files(docs.repartition(4), path, tokenizer_file(), shard_ids=10)
    got = sorted(token_files.read_token_files(spark, path).collect())
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert [tuple(r) for r in got] == [(i * 1000 - 3000, starts[i], len(x), zlib.crc32(np.array(x, "<u4"))) for i, x in enumerate(ids)]
    shard = token_files.Shard(token_files.pack_shard([None, 4], [np.array([7, 8], "<u2"), np.array([9], "<u2")]))
    assert (shard.doc_ids, shard.ids(0).tolist(), shard.ids(1).tolist()) == ([None, 4], [7, 8], [9])


def test_packing_places_every_piece_without_gaps(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] * 3, "doc_id bigint, text string")
    rows = packing.packed_documents(docs, tokenizer_file(), keep_ids=True).collect()
    ids, ends = true_ids(), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length]
    assert max(ends.values()) <= 4096 and sum(ends.values()) == 3 * sum(map(len, ids))
    assert packing.packed_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_local_search_saves_sequences():
    # Best fit opens three bins of ten here; two are enough after an exchange.
    lengths = np.array([5, 4, 3, 3, 3, 2])
    start = packing.best_fit(lengths, 10)
    found = packing.local_search(lengths, start, 10)
    assert sorted(i for b in found for i in b) == list(range(6))
    assert len(found) == math.ceil(lengths.sum() / 10) and max(lengths[b].sum() for b in found) <= 10


def test_digests_don_t_depend_on_neighbours():
    random.seed(3)
    texts = [" ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(n)) for n in (1, 3, 40, 400, 4000)] + ["", "-" * 500, None]
    ranks = digests.rarity_ranks(np.arange(digests.LEVELS)[::-1])
    together = digests.digests(texts, ranks)
    assert together == [digests.digests([t], ranks)[0] for t in texts]
    half = texts[4][:len(texts[4]) // 2] + texts[4][::-1][:len(texts[4]) // 2]
    edited = digests.digests([half], ranks)[0]
    assert 0.3 < digests.digest_likeness(together[4], edited) < 0.7
    assert digests.digest_likeness(together[4], together[3]) < 0.1
    assert digests.digest_likeness("", "") == 1 and digests.digest_likeness("", together[0]) == 0


def test_short_texts_are_alike_whatever_their_length():
    random.seed(5)
    ranks = digests.rarity_ranks(np.arange(digests.LEVELS)[::-1])
    for size in range(60, 400, 4):
        text, other = (" ".join("".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(60))[:size] for _ in range(2))
        own, edited, cut, unlike = digests.digests([text, text[:size // 2] + other[size // 2:], text[:-size // 4], other], ranks)
        assert digests.digest_likeness(own, edited) > 0.2 and digests.digest_likeness(own, cut) > 0.4
        assert digests.digest_likeness(own, unlike) < 0.2
    assert digests.digest_likeness(*digests.digests(["1234567", "12345678"], ranks)) > 0.3


def test_entropy_levels_match_plain_counts():
    data = np.frombuffer(os.urandom(200) + b"abab" * 30, np.uint8)
    plain = [sum(digests.TERM[n] for n in np.bincount(data[i:i + digests.WINDOW]).tolist()) for i in range(len(data) - digests.WINDOW + 1)]
    assert digests.entropy_levels(data).tolist() == plain


def test_toxicity_is_learned_from_labels(spark):
    # Made-up words stand for abuse in this test; some only share their beginning.
    random.seed(4)
    plain = lambda: ["".join(random.choices("aeiklmnorst", k=7)) for _ in range(60)]
    texts, labels = [], []
    for i in range(900):
        bad = i % 4 == 0
        words = plain() + (["zorgu" + random.choice(["ba", "lin", "ter", "x"]), "vexid"] if bad else [])
        random.shuffle(words)
        texts.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id bigint, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, known).collect()}
    held = [i for i in range(900) if i % 3 == 0]
    assert np.mean([(score[i] >= 0.7) == (i % 4 == 0) for i in held]) > 0.97
    assert score[900] < 0.5 and score[901] < 0.5
    assert all(0 <= r.score < 0.7 for r in toxicity.toxicity_scores(docs, known.limit(0)).collect())
