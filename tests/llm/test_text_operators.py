"""Operators on texts against plain restatements, over rows that the tests build."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import language, packing, passages, piece_bpe, simhash, token_store, toxicity
from ledgerloom.llm.byte_bpe import ByteBpe, vocabulary_path
from ledgerloom.session import new_run_folder

SCHEMA = "doc_id bigint, text string, score string, offset string"
SHARED = "This passage of more than fifty bytes stands in several documents, word for word."
# Made up for the tests: white space of all kinds, marks, broken words and repeats.
TEXTS = [None, "", " ", "a", "One two", SHARED, f"Before. {SHARED} After.", f"{SHARED}{SHARED}", SHARED, "don't  stop\n\n now\t!", "é à la  carte 😀 1st", "x" * 300, "word " * 3000, "<|endoftext|> <s>", "A B C D", "a b c d"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "own", "own") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def random_texts(n=1500):
    pick = random.Random(5)
    parts = ["the", "and", "er", "ing", " ", "  ", "\n", "\t", ".", ",", "'s", "12", "é", "ß", "😀", "　", " ", "▁", "Á", "'"]
    return ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(n)]


def test_byte_ids_equal_the_library():
    # The string of an added token next to words, white space, marks and itself, and halves of it in two texts.
    added = ["a <|endoftext|> b", "a<|endoftext|>b", "<|endoftext|><|endoftext|>", "é  <|endoftext|>\n\n 's", "!<|endoftext|>!", "<<|endoftext|>>", "x <|endof", "text|> y", "<|endoftext|>", ""]
    texts = random_texts() + [t or "" for t in TEXTS] + added
    library = Tokenizer.from_file(vocabulary_path())
    expected = [x.ids + [7] for x in library.encode_batch(texts, add_special_tokens=False)]
    found = []
    for ids, bounds in ByteBpe(vocabulary_path()).encode(pa.array(texts), 7):
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == expected


def test_pieces_equal_the_library(docs, no_docs):
    texts = random_texts() + [t or "" for t in TEXTS]
    library = SentencePieceProcessor(model_file=piece_bpe.model_path())
    coder = piece_bpe.PieceBpe(piece_bpe.model_path())
    found = coder.encode(pa.array(texts))
    assert found.to_pylist() == library.encode(texts)
    assert coder.decode(found).to_pylist() == library.decode(library.encode(texts))
    rows = {r["doc_id"]: r for r in piece_bpe.encode_and_decode(docs, piece_bpe.model_path()).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert rows[i * 3]["n_tokens"] == len(ids)
        assert rows[i * 3]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i * 3]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_bpe.encode_and_decode(no_docs, piece_bpe.model_path()).count() == 0


def test_store_gives_back_every_id_in_order(spark, docs, no_docs):
    path = new_run_folder(spark, "store-test")
    token_store.write_store(docs, path, vocabulary_path(), 2)
    library, start = Tokenizer.from_file(vocabulary_path()), 0
    for row, text in zip(token_store.read_store(spark, path).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    token_store.write_store(no_docs, path + "-none", vocabulary_path(), 2)
    assert token_store.read_store(spark, path + "-none").count() == 0


def test_packed_ids_of_every_size_return():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 70_003, dtype=np.uint32)
    assert (token_store.unpack_ids(*token_store.pack_ids(ids), len(ids)) == ids).all()


def test_packing_is_gapless_complete_and_tight(docs, no_docs):
    pieces = packing.token_pieces(docs, vocabulary_path(), 0, 64)
    rows = packing.pack(pieces, 64).collect()
    assert sorted((r["doc_id"], r["piece"]) for r in rows) == sorted((r["doc_id"], r["piece"]) for r in pieces.collect())
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= -(-sum(filled.values()) // 64) + 1
    assert packing.pack(packing.token_pieces(no_docs, vocabulary_path(), 0, 64), 64).count() == 0


def test_large_pieces_pair_with_the_longest_partner_that_fits():
    plan = packing.plan_sequences({70: 1, 60: 1, 40: 1, 35: 1, 5: 1}, 100)
    place = {(size, first): sequence for size, _, sequence, first in [(p[0], p[1], p[2], p[1]) for p in plan]}
    assert place[60, 0] == place[40, 0] and place[70, 0] == place[5, 0] != place[35, 0]


def fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, no_docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in rows.items()} == prints
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r["component_id"] for k, r in rows.items()} == group
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_of_a_large_group_tie_it_together():
    random = np.random.default_rng(3)
    flips = random.integers(0, 64, (6000, 2))
    prints = np.unique((np.uint64(1) << flips[:, 0].astype(np.uint64)) ^ (np.uint64(1) << flips[:, 1].astype(np.uint64)))
    prints = np.unique(np.concatenate([prints, prints ^ np.uint64(0xFFFF0000)]))
    root = {int(p): int(p) for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in simhash.group_links(prints, prints.view(np.int64), 3):
        for x, y in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()):
            root[find(x)] = find(y)
    assert len({find(int(p)) for p in prints}) == 2


def test_passages_go_to_the_byte(docs, no_docs):
    seen = {}
    rows = {r["doc_id"]: r["cut"] for r in passages.remove_repeated_passages(docs).collect()}
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = np.zeros(len(body), dtype=bool)
        for at in range(len(body) - 49):
            if seen.setdefault(body[at : at + 50], i) < i:
                gone[at : at + 50] = True
        cut = rows[i * 3]
        assert (cut["n_bytes"], cut["n_removed"]) == (len(body), gone.sum())
        assert cut["n_spans"] == (np.diff(np.append(0, gone.astype(int))) == 1).sum()
        assert bytes(cut["kept"]) == bytes(b for b, g in zip(body, gone) if not g)
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_runs_with_one_hash_are_told_apart(monkeypatch):
    hashed = passages.chunk_keys
    monkeypatch.setattr(passages, "chunk_keys", lambda *a: hashed(*a) % np.uint64(3))
    random = np.random.default_rng(4)
    data = random.integers(0, 2, 600, dtype=np.uint8)
    at, size = random.integers(0, 500, 3000), random.integers(8, 20, 3000)
    first, group = passages.distinct_runs(data, at, size)
    runs = [data[a : a + n].tobytes() for a, n in zip(at, size)]
    assert [runs[i] for i in first[group]] == runs and len(first) == len(set(runs))


def test_chain_marginals_equal_all_paths():
    chain = toxicity.Chain(np.zeros(0), np.zeros(0), np.log([0.7, 0.3]), np.log([[0.9, 0.1], [0.4, 0.6]]))
    evidence = np.array([0.5, -1.0, 2.0, 0.1])
    weight = {}
    for path in range(16):
        y = [path >> t & 1 for t in range(4)]
        weight[path] = np.exp(chain.first[y[0]] + sum(chain.step[a, b] for a, b in zip(y, y[1:])) + evidence @ y)
    expected = [sum(w for p, w in weight.items() if p >> t & 1) / sum(weight.values()) for t in range(4)]
    assert np.allclose(chain.marginals(evidence, np.array([0])), expected)


def test_toxic_words_are_found_in_unseen_texts(spark, docs, no_docs):
    pick = random.Random(2)
    # Made up for the test: "zorg" stands for an insult.
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(400)]
    made = [(i, " ".join(pick.choices(words, k=60) + ["zorg"] * (i % 5 == 0) + pick.choices(words, k=20)), int(i % 5 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    chain = toxicity.train(labelled, labelled)
    rows = spark.createDataFrame([(1, f"{words[0]} Zorg, {words[1]}"), (2, f"{words[2]} {words[3]}"), (3, ""), (4, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["t"] for r in rows.withColumn("t", toxicity.toxicity(chain)).collect()}
    assert found[1]["score"] > 0.9 and [tuple(s) for s in found[1]["spans"]] == [(7, 11)]
    assert max(found[i]["score"] for i in (2, 3, 4)) < 0.3
    assert toxicity.train(labelled, labelled.where("toxic > 1")).weights.size == 0
    assert toxicity.sampled_labels(labelled, 50).count() == 50
    assert docs.withColumn("score", toxicity.toxicity(chain)).count() == len(TEXTS)


def test_a_toxic_word_of_few_documents_counts():
    pick = random.Random(6)
    # Made up for the test: "zorg" and the rare "blick" stand for insults.
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(400)]
    made = [" ".join(pick.choices(words, k=20) + (["blick"] if i < 50 else ["zorg"]) * (i % 10 == 0) + pick.choices(words, k=5)) for i in range(3000)]
    chain = toxicity.fit(pa.array(made), np.arange(3000) % 10 == 0)
    scores = toxicity.Scorer(chain).score(pa.array([f"{words[0]} blick {words[1]}", f"{words[2]} {words[3]}"])).field("score").to_pylist()
    assert scores[0] > 0.9 and scores[1] < 0.3


def test_language_weighs_all_evidence(spark, no_docs):
    # Made up for the test: two languages with their own letters.
    texts = [(i, ("lorem dolor sit amet " if i % 2 else "kyrk wyxz zwak qwyx ") * 5, "la" if i % 2 else "xx") for i in range(60)]
    model = language.fit_text_model(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    rows = [(i, t, d, "a.example.org" if d == "la" else "b.example.net") for i, t, d in texts]
    rows += [(100, "", None, "a.example.org"), (101, None, "xx", None), (102, "lorem dolor sit amet", "xx", "b.example.net"), (103, "ЖЖЖЖЩЩЩЩЪЪЪЪ" * 9, None, None)]
    found = {r[0]: r["language"] for r in language.identify(spark.createDataFrame(rows, "doc_id bigint, text string, declared string, host string"), model).collect()}
    assert all(found[i] == d for i, _, d in texts)
    assert (found[100], found[101], found[102], found[103]) == ("la", "xx", "la", "und")
    none = no_docs.select("doc_id", "text", F.col("score").alias("declared"), F.col("score").alias("host"))
    assert language.identify(none, model).count() == 0


def test_a_text_does_not_vote_for_itself(spark):
    # Made up for the test: a hundred texts of each language, one text on a host of its own, and two empty ones.
    texts = [(i, ("lorem dolor " if i % 2 else "kyrk wyxz ") * 5, "la" if i % 2 else "xx") for i in range(200)]
    model = language.fit_text_model(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    rows = [(i, t, None, "many.org") for i, t, _ in texts] + [(900, "lorem dolor", None, "one.net"), (901, "", None, "none.com"), (902, "", None, "none.com")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows, "doc_id bigint, text string, declared string, host string"), model).collect()}
    evidence = spark.createDataFrame([("lorem dolor",)], "text string").select(language.text_evidence(model, "text")).first()[0]
    # The others are a hundred texts of each language, so its own evidence alone decides how sure it is.
    assert found[900]["probability"] == pytest.approx(1 / (1 + np.exp(evidence[1] - evidence[0])))
    assert found[901]["text_language"] == "und" and found[901]["probability"] == pytest.approx(0.5, abs=0.01)


def test_every_labelled_language_is_learned(spark):
    # Made up for the test: many texts and copies of one language, one text of another, and one that has long texts only.
    rows = [(f"kyrk wyxz {i} zwak {'qw' * (i % 7)}", "xx") for i in range(300)] + [("kyrk wyxz", "xx")] * 300
    rows += [("lorem dolor sit amet", "la"), ("ababa cacadu " * 3000, "lo"), ("", "none"), (None, "none"), ("text", None)]
    model = language.fit_text_model(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert model.languages == ["la", "lo", "xx"]


def test_scores_on_labels_that_were_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train_on_labels(texts, labels)
    held = texts.join(labels.where(toxicity.held_out()), "doc_id").select("toxic", (toxicity.toxicity(chain)["score"] >= 0.3).alias("hit"))
    counts = {(r["toxic"], r["hit"]): r["count"] for r in held.groupBy("toxic", "hit").count().collect()}
    assert counts[1, True] > 0.75 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.03 * counts[0, False]
    assert zlib.crc32(b"7") % 4 == spark.range(7, 8).select(F.crc32(F.col("id").cast("string").cast("binary")) % 4).first()[0]


def test_suffixes_are_ordered_by_their_bytes():
    random = np.random.default_rng(6)
    data = np.append(random.integers(0, 2, 900, dtype=np.uint8) * 255, np.zeros(8, dtype=np.uint8))
    places = np.concatenate([random.integers(0, 850, 2000), np.arange(850)])
    for depth in (8, 13, 24, 50):
        order, new = passages.suffix_array(data, places, depth)
        found = [data[p : p + depth].tobytes() for p in places[order]]
        assert found == sorted(found) and len(set(order.tolist())) == len(places)
        assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


def test_passages_across_many_blocks(spark):
    pick = random.Random(8)
    # Made up for the test: short words, so that many strings are almost equal, and one passage in a third of all texts.
    lines = [" ".join(pick.choices(["so", "la", "ti", "é"], k=40)) for _ in range(30)]
    texts = [" ".join(pick.choices(lines, k=3) + [SHARED] * (i % 3 == 0))[pick.randrange(60) :] for i in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    cuts = {r["doc_id"]: r["cut"] for r in passages.remove_repeated_passages(rows, block_bytes=1000).collect()}
    seen = {}
    for i, text in enumerate(texts):
        body = text.encode()
        gone = {b for at in range(len(body) - 49) if seen.setdefault(body[at : at + 50], i) < i for b in range(at, at + 50)}
        assert bytes(cuts[i]["kept"]) == bytes(b for at, b in enumerate(body) if at not in gone)
