"""Ranked search, token alignment and text quality against brute force. All rows here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, exact, phrases, quality, ranking, similar, toxicity
from ledgerlake.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
VOCABULARIES = alignment.Vocabularies(BYTES, PIECES)


def texts() -> list[str | None]:
    """Copies, ties, blanks, NULL, other scripts, control characters and a long text."""
    pick = random.Random(11)
    words = [a + b for a in ("the", "Ko", "éta", "x1", "ß") for b in ("", "s", "la", "-mu", "_io")]
    some = lambda n: " ".join(pick.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    return [None, "", " ", "\n\n", "the", "The", "the the", "<|endoftext|> the <s>", "a▁b the", "\x00ta\x1f the", "日本 the 語", "éta ÉTA", some(9000),
            *[some(pick.randint(1, 60)) for _ in range(150)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 2, t, 7) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score bigint").repartition(3)


def terms(text: str | None) -> list[bytes]:
    found = re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())
    return [re.sub(rb"[A-Z]", lambda m: m[0].lower(), t) for t in found]


@pytest.mark.parametrize("tree_terms, block", [(1_000_000, 2000), (40, 3)])
def test_ranking_equals_scoring_every_document(spark, docs, tree_terms, block):
    asked = [("a", "the etala éta Kos"), ("b", "the the x1"), ("c", "nowhere"), ("d", None), ("e", ""), ("f", "ßs x1_io, éta"), ("f", "ßs x1_io, éta"), (None, "ko")]
    got = collections.Counter(tuple(r) for r in ranking.search(
        docs, spark.createDataFrame(asked, "item_id string, text string"), most=5, block=block, tree_terms=tree_terms).collect())
    held = [(2 * k, collections.Counter(terms(t))) for k, t in enumerate(texts()) if terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holders = collections.Counter(t for _, c in held for t in c)
    expected = collections.Counter()
    for item, text in set(asked):
        scores = []
        for doc, counts in held:
            m = 75 + 25 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if counts[t])
            scores.append((-score, doc))
        expected.update((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:5], 1) if score < 0)
    assert got == expected


def test_branches_that_cannot_win_are_passed_over():
    pick, size = np.random.default_rng(2), 4000
    lists = [np.sort(pick.choice(60, 8, replace=False, p=np.arange(60, 0, -1) / 1830)) for _ in range(size)]
    upto = np.arange(size + 1) * 8
    tree = ranking.DocumentTree(np.arange(size), upto, np.concatenate(lists), pick.integers(1, 9, size * 8), np.full(size, 100))
    weights = np.zeros(60, np.int64)
    weights[[3, 40, 58]] = 100, 3000, 5000
    best, opened = ranking.Best(5), []
    inner, tree.docs.bounds = tree.docs.bounds, lambda *span: opened.append(span[1] - span[0]) or inner(*span)
    tree.search(weights, best)
    scores = inner(0, size, weights)
    order = np.lexsort((tree.ids, -scores))[:5]
    assert best.ids.tolist() == tree.ids[order].tolist() and best.scores.tolist() == scores[order].tolist()
    assert sum(opened) < size / 2


def test_alignment_equals_the_public_libraries(docs):
    library, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    byte_of = {letter: bytes([k]) for k, letter in enumerate(byte_letters())}
    counts, found = collections.Counter(), {}
    for k, text in enumerate(texts()):
        a = library.encode(f" {text}", add_special_tokens=False)
        sides = [[(i, b"".join(map(byte_of.get, t))) for i, t in zip(a.ids, a.tokens)],
                 [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
                  for i in pieces.encode(text or "")]]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            found[2 * k] = (0, 0, "", [])
            continue
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in sides]
        groups, links, last = [], [], (0, 0)
        for end in sorted({*ends[0]} & {*ends[1]}):
            at = [e.index(end) + 1 for e in ends]
            ids = [[i for i, _ in side[a:b]] for side, a, b in zip(sides, last, at)]
            groups.append("|".join(",".join(map(str, part)) for part in ids))
            links.append((ids[0][-1], ids[1][-1]))
            last = at
        counts.update(links)
        found[2 * k] = (len(sides[0]), len(sides[1]), hashlib.sha256(";".join(groups).encode()).hexdigest(), links)
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    aligned = alignment.aligned_tokens(docs, VOCABULARIES, block_chars=2000).cache()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups_sha256"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"])
           for r in alignment.with_pair_counts(aligned, alignment.pair_counts(aligned), VOCABULARIES).collect()}
    assert got == {doc: (*row, len(links), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
                   for doc, (*row, links) in found.items()}


def test_long_white_space_is_encoded_like_the_public_library():
    side = alignment.ByteTokens(open(BYTES, encoding="utf-8").read())
    for text in (" " * (alignment.LONG_TEXT + 5), "\n" * 5000 + "x"):
        assert side.encode([text]).values.to_pylist() == side.whole.encode(f" {text}", add_special_tokens=False).ids


def test_line_chances_equal_a_sum_over_all_labellings():
    pick = np.random.default_rng(4)
    chain = quality.Chain(3)
    chain.weights, chain.follow = pick.normal(size=3), pick.normal(size=(2, 2))
    before = np.array([0, 4, 4, 5, 10])
    rows = pick.normal(size=(10, 3))
    chance, pairs = chain.chances(rows, before)
    for k, (a, b) in enumerate(zip(before[:-1], before[1:])):
        total, good, told = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = math.exp(sum(rows[a + t] @ chain.weights for t, y in enumerate(labels) if y) + sum(chain.follow[y, z] for y, z in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for y, z in zip(labels, labels[1:]):
                told[y, z] += weight
        assert np.allclose(chance[a:b], good / total) and np.allclose(pairs[k], told / total)


def test_quality_of_documents_that_were_not_learned(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("aeionrstlm", k=pick.randint(2, 8)))
    line = lambda: " ".join(word() for _ in range(pick.randint(3, 12))).capitalize() + "."
    junk = lambda: pick.choice([lambda: " ".join(word() + "$%" for _ in range(8)), lambda: " ".join([word()] * 9), lambda: line().upper() + "!!"])()
    rows = []
    for k in range(900):
        good = k % 3 > 0
        rows.append((k, "\n".join(line() if good or n < 2 else junk() for n in range(pick.randint(3, 9))), int(good)))
    rows += [(9000, None, None), (9001, "", None), (9002, "\n\n", None), (9003, " ".join(line() for _ in range(20_000)), None)]
    docs = spark.createDataFrame([(k, t, 1.0) for k, t, _ in rows], "doc_id bigint, text string, score double").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id bigint, quality int")
    found = quality.score(docs, quality.train(docs, labels)).withColumn("held_out", quality.held_out("doc_id")).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    goal = {k: y for k, _, y in rows}
    tested = [(r["score"] >= 0.5) == bool(goal[r["doc_id"]]) for r in found if r["held_out"] and goal[r["doc_id"]] is not None]
    assert len(tested) > 200 and sum(tested) > 0.97 * len(tested)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[9000] == scores[9001] == scores[9002] < 0.5 < scores[9003]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", "the")], "item_id string, text string")
    assert ranking.search(none, items).collect() == [] and ranking.search(docs, items.limit(0)).collect() == []
    aligned = alignment.aligned_tokens(none, VOCABULARIES)
    assert alignment.with_pair_counts(aligned, alignment.pair_counts(aligned), VOCABULARIES).collect() == []
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score(none, quality.train(none, labels)).collect() == []
    assert {r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()} == {0.5}


def test_filters_keep_columns_with_the_names_that_operators_use(spark):
    named = ["hit_id", "other_id", "toxic_id", "text_sha256", "a.b"]
    docs = spark.createDataFrame([(k, f"text {k} of its own", *named) for k in range(4)], ["doc_id", "text", *named])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(1, "text 3 of its own")], "item_id bigint, text string")
    for kept, rows in ((toxicity.without_toxic(docs, labels), 4), (similar.one_of_each_group(docs), 4), (phrases.without_benchmark(docs, items), 3),
                       (exact.without_duplicates(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "a.b"])), 4)):
        found = kept.collect()
        assert len(found) == rows and all(r["text_sha256"] == "text_sha256" and r["hit_id"] == "hit_id" for r in found)
