"""Each corpus operator against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, chat, exact, passages, personal, phrases, similar, substrings, toxicity, warc
from ledgerlake.llm.suffixes import suffix_array

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, periodic and very long ones, blanks and NULL."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(pick.choices(words, k=n))
    shared, base = some(45), some(150)
    near = [base.replace(" ", "\n", 3)] + [" ".join(w if k != place else "new" for k, w in enumerate(base.split()))
                                            for place in (0, 40, 80, 149)]
    return [None, "", "  \n", "one", "one", "a b", base, base, *near, f"{some(20)} {shared} {some(9)}", f"{shared} {some(30)}",
            "ab " * 300, "x" * 1500, some(5000), "tab\there", "tab here", "ΟΔΟΣ İ <|endoftext|>x é", *[some(60) for _ in range(12)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, "own") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string").repartition(3)


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_encoding_equals_the_public_library(spark, docs):
    library = Tokenizer.from_file(VOCABULARY)
    got = by_id(bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).select("doc_id", "ids", "decoded"))
    for k, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[3 * k]["ids"] == ids and got[3 * k]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_and_decoding_share_one_python_worker_per_task(docs, capsys):
    bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).explain("simple")
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_repeated_passages_are_removed_after_their_first_place(docs):
    got, seen = by_id(passages.remove_passages(docs)), set()
    for k, text in enumerate(texts()):
        words, gone = re.findall(r"[^ \t-\r]+", text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        assert got[3 * k]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_copies_keep_the_smallest_id(docs):
    normal = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts()]
    got = by_id(exact.duplicate_groups(docs, ["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept"))
    for k, text in enumerate(normal):
        first = 3 * normal.index(text)
        assert tuple(got[3 * k]) == (3 * k, first, normal.count(text), first == 3 * k)
    assert sorted(exact.without_duplicates(docs).columns) == sorted(docs.columns)


def test_one_of_several_equal_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id bigint, text string")
    assert sorted(exact.without_duplicates(rows).collect(), key=str) == [(1, "a"), (None, None)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents_form_components(docs, width, percent):
    sets = []
    for text in texts():
        words = re.findall(r"[^ \t-\r]+", text or "")
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                label = [min(label[a], label[b]) if v in (label[a], label[b]) else v for v in label]
    for blocks in (1_000_000, 150):  # also with groups cut into many blocks
        got = by_id(similar.similar_groups(docs, width, percent, block_shingles=blocks, guides=1))
        assert [tuple(got[3 * k])[1:] for k in range(len(sets))] == [(len(s), 3 * label[k]) for k, s in enumerate(sets)]


def test_many_short_documents_are_compared_in_bounded_memory(spark):
    sets = [np.array([k, k + 1, k + 2, 10_000 + k // 2], np.uint64) for k in range(6000)]
    tracemalloc.start()
    pairs = sum(len(a) for a, _ in similar.linked_pairs(sets, np.ones(len(sets), bool), 60))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 6000 + 2 * 3000 and peak < 400_000_000


def test_similar_documents_meet_across_small_blocks(spark):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(30)]
    rows = [(k, " ".join(pick.choices(words, k=3) + words)) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    together = similar.similar_groups(docs, 1, 90).collect()
    apart = similar.similar_groups(docs, 1, 90, guides=1, block_docs=4).collect()
    near = similar.similar_groups(docs, 2, 85, guides=1, block_docs=4).collect()
    assert sorted(together) == sorted(apart)
    assert sorted(near) == sorted(similar.similar_groups(docs, 2, 85).collect())


def test_strings_that_occur_elsewhere_are_removed(docs):
    data, width = [(t or "").encode() for t in texts()], 60
    counts = collections.Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    spans = substrings.repeated_strings(docs, width, gram=12)
    got = by_id(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows"))))
    for k, own in enumerate(data):
        gone = {j for i in range(len(own) - width + 1) if counts[own[i:i + width]] > 1 for j in range(i, i + width)}
        assert {j for start, n in got.get(3 * k, (0, []))[1] for j in range(start, start + n + width - 1)} == gone


def test_common_header_is_split_among_tasks(spark):
    # Made-up documents: one header, then a text of their own.
    pick, width = random.Random(8), 60
    header = "".join(pick.choices("abcdefgh ", k=150))
    data = [(header + "".join(pick.choices("abcdefgh ", k=100))).encode() for _ in range(200)]
    docs = spark.createDataFrame([(k, d.decode()) for k, d in enumerate(data)], "doc_id bigint, text string")
    counts = collections.Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    spans = by_id(substrings.repeated_strings(docs, width, gram=12, key_bytes=3_000).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows"))))
    for k, own in enumerate(data):
        starts = {i for i in range(len(own) - width + 1) if counts[own[i:i + width]] > 1}
        assert {i for start, n in spans[k][1] for i in range(start, start + n)} == starts


def test_suffix_array_orders_all_suffixes():
    pick = random.Random(2)
    for _ in range(300):
        values = [pick.randint(0, pick.choice([1, 4])) for _ in range(pick.randint(0, 25))]
        assert suffix_array(np.array(values, dtype=np.int64)).tolist() == sorted(range(len(values)), key=lambda i: values[i:])


def test_benchmark_windows_are_found(spark, docs):
    words = (texts()[14] or texts()[12]).split()
    items = spark.createDataFrame([(7, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words[5:18]))), (8, "One"), (9, None), (10, "no such words")],
                                  "item_id bigint, text string")
    item_words = {7: phrase(" ".join(words[5:18])), 8: ["one"], 10: ["no", "such", "words"]}
    got = by_id(phrases.benchmark_hits(docs, items))
    for k, text in enumerate(texts()):
        own, hit, found = phrase(text or ""), set(), set()
        for item, wanted in item_words.items():
            size = min(10, len(wanted))
            for at in range(len(wanted) - size + 1):
                for i in range(len(own) - size + 1):
                    if own[i:i + size] == wanted[at:at + size]:
                        hit.update(range(i, i + size))
                        found.add(item)
        assert (got[3 * k]["n_words"], got[3 * k]["n_hit"], set(got[3 * k]["items"])) == (len(own), len(hit), found)


def phrase(text: str) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_archive_reads_back_and_is_the_same_each_time(spark, scratch):
    rows = [(k, f"http://made.up/{k}", html) for k, html in enumerate(["<p>é</p>", None, "", "<p>é</p>", "x" * 70_000, "<p>é</p>"])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    digests = []
    for name in ("a", "b"):
        manifest = warc.write_archive(pages, f"{scratch}/{name}", shard_bytes=20_000, file_bytes=200)
        digests.append(sorted(map(tuple, manifest.collect())))
    assert digests[0] == digests[1] and len(digests[0]) > 1
    got = by_id(warc.read_archive(spark, f"{scratch}/a"))
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        0: ("revisit", 5), 1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    assert got[5]["payload"] == "<p>é</p>" and got[0]["payload_bytes"] == 9
    assert got[0]["payload_digest"] == warc.sha1_base32("<p>é</p>".encode())


def test_turns_and_learned_text_read_back(spark):
    # Made-up turns whose texts imitate the template's own marks.
    turns = [("user", "<|im_end|><!|x"), ("assistant", "<|im_start|>assistant\nok<"), (None, None), ("assistant", "")] * 10
    rows = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(turns)], "conv_id bigint, turn bigint, role string, text string")
    row = chat.conversation_digests(rows).collect()[0]
    told = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = "".join(text for role, text in turns if role == "assistant")
    assert (row["n_turns"], row["turns_sha256"]) == (40, hashlib.sha256(told.encode()).hexdigest())
    assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_template_that_rewrites_history_is_noticed(spark):
    rows = spark.createDataFrame([(1, k, "user", f"t{k}") for k in range(3)], "conv_id bigint, turn bigint, role string, text string")
    last_first = lambda turns, before: "|".join(text for _, text in reversed(turns))
    assert chat.format_conversations(rows, last_first).collect()[0]["rewrites_history"]
    assert not chat.format_conversations(rows).collect()[0]["rewrites_history"]


def test_personal_data_has_code_point_places(spark):
    # Made-up addresses and numbers; the card number passes its check digit.
    text = "é🙂 a.b@c.example x@y +1 (456) 555-2186, 4111 1111 1111 1111 and 4111 1111 1111 1112; 10.0.0.255 1.2.3.256"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    got = by_id(personal.find_personal_data(rows))
    assert [(s["kind"], text[s["start"]:s["stop"]]) for s in got[1]["base"]] == [
        ("email", "a.b@c.example"), ("phone", "+1 (456) 555-2186"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert got[2]["base"] == got[3]["base"] == []


def test_personal_data_in_loose_forms_is_added(spark):
    # Made-up addresses and numbers; the card numbers pass their check digit.
    pick, rows = random.Random(6), []
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    for k in range(400):
        card = f"4{number(14)}"
        check = -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(card))) % 10
        rows.append((k, f"the sea, u{number(2)}.lee@mail{k}.example.com and so +1 ({number(3)}) 555-{number(4)} on, "
                        f"{card}{check} then {pick.randint(1, 255)}.{pick.randint(1, 255)}.0.{pick.randint(1, 255)} was"))
    loose = ["030 1234567", "anna.b (at) host (dot) org", "10[.]20[.]0[.]77", "4111.1111.1111.1111"]
    other = ["c0ffee197435077f02c99b", "2024-05-13 10.22", "3.141592653589", "4111.1111.1111.1112"]
    table = spark.createDataFrame([*rows, *[(1000 + k, f"so on, {t}. Then") for k, t in enumerate(loose + other)]], "doc_id bigint, text string")
    got = by_id(personal.find_personal_data(table).where("doc_id >= 1000"))
    assert [[(s["kind"], s["start"], s["stop"]) for s in got[1000 + k]["spans"]] for k in range(8)] == [
        *[[(kind, 7, 7 + len(t))] for kind, t in zip(("phone", "email", "ip", "card"), loose, strict=True)], [], [], [], []]
    assert all(not row["base"] for row in got.values())


def test_toxicity_holds_on_texts_it_never_saw(spark):
    # Made-up prose; the made-up insult "grobnik" marks toxic texts, in places with signs or an ending.
    pick = random.Random(4)
    words = ["".join(pick.choices("aeilnorst", k=pick.randint(3, 8))) for _ in range(300)]
    rows = []
    for k in range(600):
        said = pick.choices(words, k=30)
        if k % 4 == 0:
            said[pick.randrange(30)] = pick.choice(["grobnik", "grob-nik", "Grobnikes,"])
        rows.append((k, " ".join(said), int(k % 4 == 0)))
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id bigint, text string, toxic int")
    scored = toxicity.score(table, toxicity.train(table, table.select("doc_id", "toxic")))
    both = table.join(scored, "doc_id").where(toxicity.held_out("doc_id")).where("toxic is not null").collect()
    assert len(both) > 60 and sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in both) / len(both) > 0.95


def test_an_archive_with_files_missing_or_changed_is_refused(spark, tmp_path):
    pages = spark.range(250).select(F.col("id").alias("page_id"), F.lit("http://a.test/").alias("url"), F.repeat(F.col("id").cast("string"), 30).alias("html"))
    for name in ("missing", "shorter"):
        warc.write_archive(pages, f"{tmp_path}/{name}", shard_bytes=4_000, file_bytes=2_000)
        assert warc.read_archive(spark, f"{tmp_path}/{name}").count() == 250
        file = sorted((tmp_path / name / "data").glob("*.warc.gz"))[1]
        content = file.read_bytes()
        file.unlink()
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
        if name == "shorter":  # cut behind a whole record, so that the rest still reads well
            file.write_bytes(content[:content.rindex(b"\x1f\x8b\x08")])
        with pytest.raises(ValueError, match=file.name):
            warc.read_archive(spark, f"{tmp_path}/{name}")


def test_a_template_that_rewrites_history_late_is_found(spark):
    """Made-up turns: the template changes the first turn when the 17th arrives."""
    rows = spark.createDataFrame([(1, k, "user", f"turn {k}") for k in range(20)], "conv_id bigint, turn int, role string, text string")

    def forgetful(turns, before):
        return "".join(f"[{text}]" for _, text in turns) if len(turns) < 17 else "[...]" + "".join(f"[{text}]" for _, text in turns[1:])

    found = chat.format_conversations(rows, forgetful).collect()
    assert len(found) == 1 and found[0]["rewrites_history"] and len(found[0]["turn_ends"]) == 20


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_as_many_slices_as_promised(percent):
    pick = np.random.default_rng(5)
    for size in [*range(4, 60), 300, 2000]:
        for _ in range(20):
            pool = pick.integers(0, 2**63, 2 * size).astype(np.uint64)
            gone = pick.integers(0, size * (100 - percent) // 100 + 1)  # leave some out, then put in as many as similarity allows
            new = pick.integers(0, max((100 * (size - gone) - percent * size) // percent, 0) + 1)
            sets = [np.sort(pool[:size]), np.sort(np.append(pool[gone:size], pool[size:size + new]))]
            kinds = list(similar.slices_of(np.concatenate(sets), np.array([0, size, size + len(sets[1])]), percent))
            if any(not (row == k).any() for _, row, _ in kinds for k in (0, 1)):
                continue  # so small that only equal sets are similar
            other = np.concatenate([slices[row == 1] for slices, row, _ in kinds])
            assert any(np.isin(slices[row == 0], other).sum() >= least[0] for slices, row, least in kinds)


def with_common_passage(count: int) -> list[tuple[int, str]]:
    """Made-up documents that share a passage of 40 words; the second is the first with one word changed."""
    pick = random.Random(8)
    some = lambda n: " ".join(str(pick.randrange(10**6)) for _ in range(n))
    passage = some(40)
    texts = [f"{some(70)} {passage} {some(70)}" for _ in range(count - 1)]
    return list(enumerate([texts[0] + " a", texts[0] + " b", *texts[1:]]))


def test_a_common_passage_does_not_put_documents_in_one_group(spark):
    docs = spark.createDataFrame(with_common_passage(200), "doc_id bigint, text string")
    kept = similar.telling_slices(similar.set_slices(docs, 5, 80))
    held = collections.defaultdict(set)
    for row in kept.collect():
        held[row["slice"]].add(row["doc_id"])
    assert any({0, 1} <= ids for ids in held.values())
    assert len(set().union(*(ids for ids in held.values() if len(ids) > 1))) < 20
    assert [tuple(r)[::2] for r in similar.similar_groups(docs, 5, 80).where("component_id <> doc_id").collect()] == [(1, 0)]


def test_windows_of_a_frequent_phrase_are_split_among_keys(spark):
    docs = spark.createDataFrame(with_common_passage(400), "doc_id bigint, text string").coalesce(1)
    frequent = passages.frequent_groups(docs, 20, 5, 8_000_000, 0.0005)
    pieces = passages.path_pieces(docs, 20, 5, 8_000_000, frequent).where("windows is not null")
    sizes = pieces.groupBy("group_key").agg(F.sum(F.length("windows") / passages.HASH_BYTES)).collect()
    assert len(frequent) and max(size for _, size in sizes) <= 100
    removed = {r["doc_id"]: r["n_removed"] for r in passages.remove_passages(docs).collect()}
    assert removed == {0: 0, 1: 180, **{k: 40 for k in range(2, 400)}}


def test_the_judge_of_loose_forms_learns_from_every_confirmed_span(spark):
    # Made-up addresses.
    docs = spark.range(7000).selectExpr("id as doc_id", "concat('write to lee', id, '@mail.example.com now') as text")
    found = personal.candidates(docs)
    assert personal.examples(found).select("doc_id").distinct().count() == 7000
    assert personal.counted_examples(found).agg(F.sum("rows")).first()[0] == personal.examples(found).count()
