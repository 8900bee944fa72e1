"""Classifiers, mixing, host rules, archives and token shards on small made-up corpora."""

import collections
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from serprank.llm import archive, compression, hosts, mixing, texts, tokens, toxicity
from serprank.llm.wavelet import Wavelet, build
from tests.llm.corpus import SCHEMA, WORD, odd_texts, rows, sentence


# mixing


def test_targets_share_by_weight_up_to_the_cap():
    assert mixing.repeating_weights(["b", None, "a", "é"]) == [2, 1, 1, 3]
    assert mixing.targets([60, 60, 60], [1, 2, 3]) == [30, 60, 90]
    assert mixing.targets([10, 100, 100], [3, 1, 2]) == [30, 60, 120]
    assert mixing.targets([0, 5], [1, 1]) == [0, 5] and mixing.targets([], []) == []
    # No target above its cap, and whatever is left is shared by weight.
    sizes = [3, 50, 7, 900, 40]
    got = mixing.targets(sizes, [1, 2, 3, 1, 2])
    assert abs(sum(got) - 1000) < 1e-9 and all(t <= 3 * s + 1e-9 for s, t in zip(sizes, got, strict=True))


@pytest.mark.parametrize("n", [1, 2, 3, 64, 65, 1000])
def test_permutations_use_each_index_once(n):
    assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_mix_takes_near_the_target(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame(rows([sentence(rng, rng.randint(1, 300)) for _ in range(400)] + odd_texts() + ["same text"] * 3), SCHEMA)
    documents, pieces = mixing.mix(docs, block_words=16, shard_words=2000)
    found = documents.collect()
    size = {(r.source_no, r.start): r["size"] for r in found if r["size"]}
    taken = collections.Counter()
    for r in pieces.collect():
        taken[r.source_no, r.start] += r.word_to - r.word_from
    assert len(found) == docs.count() and all(n <= 3 * size[k] for k, n in taken.items())
    for no, target in {(r.source_no, r.target) for r in found}:
        assert abs(sum(n for k, n in taken.items() if k[0] == no) - target) <= 16 + 0.01 * target
    again = mixing.mix(docs, block_words=16, shard_words=2000)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pieces.collect()))


def test_mixed_documents_keep_whole_texts(spark):
    # With one source all of it is taken once, and every text comes back as it was.
    data = [(i, t, "en", "only", 0, "x", 1) for i, t in enumerate(["  a b\n", "c\td ", "é f", None, ""])]
    out = mixing.mixed_documents(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in out) == [(0, "  a b\n", 6), (1, "c\td ", 4), (2, "é f", 3)]
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


# classifiers


def labelled(rng, n, mark):
    return [(i, mark(sentence(rng, rng.randint(20, 80)), i % 2), "en", "s", 0, "x", 1) for i in range(n)], [(i, i % 2, i % 2) for i in range(n)]


def test_compression_tells_good_from_bad(spark):
    docs, marks = labelled(random.Random(2), 300, lambda t, good: t if good else re.sub(" ", "!! $$ ", t.upper()))
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = compression.train(docs, labels, use=F.col("doc_id") < 200)
    found = compression.scored(docs.where("doc_id >= 200").select("doc_id", "text"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found]) > 0.95
    odd = compression.scored(spark.createDataFrame(rows(odd_texts()), SCHEMA), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    kept = compression.good_documents(docs, labels)
    assert kept.columns == docs.columns and 140 <= kept.count() <= 160


def test_factorization_machine_learns_a_pair_of_words():
    # Each of two words is harmless alone and toxic with the other.
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 2, (2, 3000)).tolist()
    terms = [np.array([1] * a + [2] * b + [3 + k % 50]) for k, (a, b) in enumerate(zip(first, second, strict=True))]
    y = np.array(first) * np.array(second)
    model = toxicity.fit(terms, y, epochs=60)
    bare = [model.odds(np.zeros(len(t), np.int64), model.rank[t], 1)[0] for t in (np.array([1]), np.array([2]), np.array([1, 2]))]
    assert bare[0] < 0 and bare[1] < 0 and bare[2] > 0


def test_toxicity_on_held_out_rows(spark):
    docs, marks = labelled(random.Random(3), 400, lambda t, bad: t + (" Nasty, words here" if bad else " kind words here"))
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels, use=F.col("doc_id") < 300)
    found = toxicity.scored(docs.where("doc_id >= 300").select("doc_id", "text"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found]) > 0.97
    odd = toxicity.scored(spark.createDataFrame(rows(odd_texts()), SCHEMA).select("doc_id", "text"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


@pytest.mark.parametrize("values", [[], [1, 1, None], [0, 0]])
def test_one_sided_labels_give_a_constant(spark, values):
    docs = spark.createDataFrame(rows(odd_texts()), SCHEMA).select("doc_id", "text")
    labels = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "doc_id long, quality int, toxic int")
    want = (values.count(1) + 1) / (values.count(1) + values.count(0) + 2)
    for module in (compression, toxicity):
        scores = {round(r.score, 9) for r in module.scored(docs, module.train(docs, labels)).collect()}
        assert scores == {round(want, 9)}


# host rules


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts_ = odd_texts() + ["\n".join(rng.choice(["a b c d e f", "# $ x", " ", "é é é é é é", "one", sentence(rng, 9)]) for _ in range(12)) for _ in range(60)]
    got = {r.doc_id: tuple(r)[1:7] for r in hosts.judged(spark.createDataFrame(rows(texts_), SCHEMA)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    for i, text in enumerate(texts_):
        text = text or ""
        w, places, seen, twice = WORD.findall(text), collections.defaultdict(list), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                twice += line in seen
                seen.add(line)
        for k in range(len(w) - 4):
            places[tuple(w[k : k + 5])].append(k)
        covered = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert got[i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), twice, len(covered), failed), text


def test_bad_hosts_go_and_small_ones_get_the_benefit(spark):
    good, bad = sentence(random.Random(5), 30), "!# " * 30
    data = [(h, h == "bad" or k % 10 == 0) for h in ("a", "b", "bad") for k in range(100)] + [("tiny", True)]
    rates = {r.host: r.rate for r in hosts.host_rates(spark.createDataFrame(data, "host string, failed boolean")).collect()}
    assert rates["bad"] > 0.95 and rates["a"] < 0.15 and rates["a"] < rates["tiny"] < 0.9
    docs = [(i, good if i % 10 == 0 or i >= 100 else bad, "en", "https://u@Bad.org:1/x" if i < 100 else "fine.org", 0, "x", 1) for i in range(400)]
    out = hosts.judged(spark.createDataFrame(docs, SCHEMA))
    assert {(r.host, r.kept) for r in out.where("not base_failed").select("host", "kept").distinct().collect()} == {("bad.org", False), ("fine.org", True)}
    assert hosts.judged(spark.createDataFrame([], SCHEMA)).count() == 0


# archives


def test_archive_gives_every_record_back(spark, tmp_path):
    long = "<p>é</p>" * 30
    pages = [(3, "http://a/\r\nX: y", long), (1, "http://b/", long), (2, None, "short"), (4, "http://c/", "short"), (5, "u", None), (6, "u", ""), (7, "v", long + "x"), (None, "w", "without id")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "x"))
    got = {r.page_id: r for r in archive.read_archive(spark, str(tmp_path / "x")).collect()}
    assert len(got) == len(pages) and spark.read.parquet(f"{tmp_path}/x/payloads").count() == 5
    for page, _, html in pages:
        data = (html or "").encode()
        r = got[page]
        assert bytes(r.payload) == data and r.digest == hashlib.sha256(data).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page == 3 else ("response", None))
    assert got[3].url == "http://a/X: y" and got[3].header.endswith("Content-Length: 0\r\n\r\n") and "WARC-Refers-To" in got[3].header


def test_one_record_of_equal_payloads_is_the_response(spark, tmp_path):
    long = "x" * 200
    pages = [(None, "a", long), (5, "b", long), (5, "b", long), (None, "c", long + "y"), (None, "c", long + "y"), (9, "d", "short"), (9, "d", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archive.write_archive(table, str(tmp_path / "x"), datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC))
    got = archive.read_archive(spark, str(tmp_path / "x")).collect()
    found = collections.Counter((r.page_id, r.url, r.record_type, r.refers_to) for r in got)
    assert found == {
        (5, "b", "response", None): 1, (5, "b", "revisit", 5): 1, (None, "a", "revisit", 5): 1,
        (None, "c", "response", None): 1, (None, "c", "revisit", None): 1, (9, "d", "response", None): 2,
    }
    assert all("\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n" in r.header for r in got)


def test_archive_of_no_pages(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "x"))
    assert archive.read_archive(spark, str(tmp_path / "x")).count() == 0


def test_damaged_payload_is_refused(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path / "x"))
    headers = spark.read.parquet(f"{tmp_path}/x/headers")
    headers.write.parquet(f"{tmp_path}/y/headers")
    headers.select("digest", F.lit("other").cast("binary").alias("payload")).write.parquet(f"{tmp_path}/y/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path / "y")).collect()


# tokens


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("distinct", [1, 2, 300])
def test_wavelet_matrix_answers_like_the_sequence(length, distinct):
    ids = np.random.default_rng(length).integers(0, distinct, length).astype(np.uint32) * 7
    w = Wavelet(build(ids))
    assert (w.tokens() == ids).all() and (w.access(np.arange(length)) == ids).all() and len(w) == length
    for token in (0, 7, 14, 5):
        assert w.count(token, length // 3, length // 2) == (ids[length // 3 : length // 2] == token).sum()
        assert (w.find(token) == np.flatnonzero(ids == token)).all()


def test_pieces_encode_like_whole_texts():
    rng = random.Random(6)
    parts = ["a", "é", " ", "  ", "\n", "'s", "12", " ", "　", "中", " ", "!", "\t", "\x85", "🙂", "<|endoftext|>"]
    some = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(5000)] + [t or "" for t in odd_texts()]
    ids, n = tokens.PieceEncoder(tokens.tokenizer_path(), 2).encode(texts.from_array(pa.array(some)))
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    for text, part in zip(some, np.split(ids, np.cumsum(n)[:-1]), strict=True):
        assert part.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_token_shards_round_trip(spark, tmp_path):
    rng = random.Random(7)
    some = odd_texts() + [sentence(rng, rng.randint(0, 60)) for _ in range(80)]
    data = rows(some)
    rng.shuffle(data)
    tokens.write_tokens(spark.createDataFrame(data, SCHEMA), str(tmp_path / "x"), tokens.tokenizer_path(), shard_tokens=500)
    got = sorted(tokens.read_tokens(spark, str(tmp_path / "x")).collect())
    whole, at = Tokenizer.from_file(tokens.tokenizer_path()), 0
    for r, text in zip(got, some, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert tokens.encoded_documents(spark.createDataFrame([], SCHEMA)).count() == 0
