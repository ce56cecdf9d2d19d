"""Byte-pair encoding of whole text columns with a public tokenizer file.

Texts are cut at white space and every distinct piece of a block is encoded
once. Encoding keeps an index from each mergeable pair to all places where it
stands, over all pieces at once. Ranks that have places are applied in
ascending order: one step merges a pair everywhere and then updates the lists
of the pairs around those places. No rows are shuffled.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Characters that Python's split() takes for white space and the tokenizer doesn't.
_NOT_BLANK = regex.compile("[\x1c-\x1f]")
_BLANK = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
NO_RANK = np.int64(2**62)


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary with word ends, read from a tokenizer's JSON text."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model, vocab = spec["model"], spec["model"]["vocab"]
        kinds = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or model["type"] != "BPE":
            raise ValueError("only vocabularies that lower-case words and have no decoder are supported")
        self.tokens = [""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, number in vocab.items():
            self.tokens[number] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, number in self.special.items():
            self.tokens[number] = token
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters, end = byte_letters(), model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = left * len(self.tokens) + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Ranks whose product stands in a pair of a lower rank: these merge one place a word at a time.
        lowest = np.full(len(self.tokens), NO_RANK)
        np.minimum.at(lowest, left, np.arange(len(pairs)))
        np.minimum.at(lowest, right, np.arange(len(pairs)))
        self.careful = (lowest[self.made] < np.arange(len(pairs))) | (left == right)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or NO_RANK."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words joined, and the number of tokens of each word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(lengths) - 1
        symbol = self.inner[data]
        symbol[ends] = self.final[data[ends]]
        size, word = len(data), np.repeat(np.arange(len(words)), lengths)
        after = np.arange(1, size + 1)
        before = np.arange(-1, size - 1)
        after[ends], before[ends - lengths + 1] = -1, -1
        rank = np.full(size, NO_RANK)
        inner = np.flatnonzero(after >= 0)
        rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])
        places: dict[int, list[np.ndarray]] = {}  # rank of a pair -> where its left part stands
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[rank[at] < NO_RANK]
            if not len(at):
                return
            at = at[np.argsort(rank[at], kind="stable")]
            of = rank[at]
            cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
            for k, part in zip(of[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts) if len(cuts) else [at]):
                if k in places:
                    places[k].append(part)
                else:
                    places[k] = [part]
                    heapq.heappush(active, k)

        note(inner)
        while active:
            k = heapq.heappop(active)
            parts = places.pop(k)
            at = np.concatenate(parts)
            at = np.sort(at[rank[at] == k])
            if not len(at):
                continue
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if self.careful[k]:
                first = np.ones(len(at), dtype=bool)
                first[1:] = word[at[1:]] != word[at[:-1]]
                if not first.all():
                    places[k] = [at[~first]]
                    heapq.heappush(active, k)
                    at = at[first]
            gone = after[at]
            symbol[at], symbol[gone], rank[gone] = self.made[k], -1, NO_RANK
            after[at] = following = after[gone]
            has = following >= 0
            before[following[has]] = at[has]
            rank[at] = NO_RANK
            rank[at[has]] = self.ranks(symbol[at[has]], symbol[following[has]])
            left = before[at]
            left = left[left >= 0]
            rank[left] = self.ranks(symbol[left], symbol[after[left]])
            note(np.concatenate((at[has], left)))
        kept = symbol >= 0
        return symbol[kept], np.add.reduceat(kept.astype(np.int64), ends - lengths + 1)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs of ``values`` that ``codes`` names; also their edges in the result."""
    lengths = lengths[codes]
    upto = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.repeat(starts[codes] - upto[:-1], lengths) + np.arange(upto[-1])], upto


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class PieceEncoder:
    """Encodes texts in blocks and remembers the ids of pieces seen before."""

    def __init__(self, bpe: WordBpe, most: int = 200_000) -> None:
        self.bpe, self.most = bpe, most
        self.words = regex.compile(rf"\n|{bpe.pattern}")
        self.special = regex.compile("(" + "|".join(map(regex.escape, bpe.special)) + ")") if bpe.special else None
        self.clear()

    def clear(self) -> None:
        self.known = Numbers()
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        special = [self.bpe.special[token] for token in self.bpe.special if self.known[f" {token}"] >= 0]
        self.remember(np.array(special, np.int32), np.arange(len(special) + 1), np.ones(len(special), dtype=bool))

    def pieces(self, text: str) -> list[str]:
        """The text's parts between white space; a special token is a part of its own."""
        if self.special and "<|" in text:
            parts = self.special.split(text)
            if len(parts) > 1:
                return [p for k, part in enumerate(parts) for p in ([f" {part}"] if k % 2 else self.pieces(part))]
        return [p for p in _BLANK.split(text) if p] if _NOT_BLANK.search(text) else text.split()

    def learn(self, new: list[str]) -> None:
        """Encode pieces that weren't seen before and remember their ids."""
        plain = "\n".join(new) + "\n"
        plain = plain if plain.isascii() else unicodedata.normalize("NFC", plain)
        plain = plain.lower() if "Σ" not in plain else "".join(map(str.lower, plain))
        found = self.words.findall(plain)
        code = Numbers({"\n": 0})  # a line end stands after each piece and has no ids
        codes = np.fromiter(map(code.__getitem__, found), np.int64, len(found))
        ids, lengths = self.bpe.encode_words([w.encode() for w in islice(code, 1, None)])
        lengths = np.concatenate(([0], lengths))
        self.remember(*gather(ids, np.cumsum(lengths) - lengths, lengths, codes), codes == 0)

    def remember(self, ids: np.ndarray, upto: np.ndarray, last: np.ndarray) -> None:
        self.starts = np.concatenate((self.starts, upto[1:][last] + self.starts[-1]))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The token ids of each text, as an Arrow list array."""
        if len(self.known) > self.most:
            self.clear()
        split = [self.pieces(t) if t else [] for t in texts]
        before = len(self.known)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.known) > before:
            self.learn([*islice(self.known, before, None)])
        flat, upto = gather(self.ids, self.starts, np.diff(self.starts), codes)
        rows = upto[np.concatenate(([0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))))]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(flat, pa.int32()))


def read_vocabulary(path: str) -> WordBpe:
    """Read a tokenizer's JSON file on the driver."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           block_chars: int = 1_500_000) -> DataFrame:
    """``docs`` with one more column: the token ids of its text.

    ``vocabulary`` is the path of a tokenizer's JSON file. A column named
    ``ids`` is replaced. NULL and empty texts have no ids; the strings of special tokens in
    a text become those tokens, as the public library does by default. The
    vocabulary, whose size is fixed, is sent to the tasks once.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.drop(ids)
    schema = docs.withColumn(ids, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(bpe.value)
        for batch in batches:
            for part in in_blocks(batch, text, block_chars):
                made = encoder.encode(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, ids])

    return docs.mapInArrow(run, schema)


def in_blocks(batch: pa.RecordBatch, text: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most`` characters."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(upto):
        base = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, base + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: its tokens joined by single spaces.

    This is the text that the public library gives for a vocabulary without a
    decoder, special tokens included. NULL ids give the empty text. Spark looks the tokens up itself: a second
    Python step after :func:`encode` would keep another Python worker for each running task.
    """
    tokens = F.from_json(F.lit(json.dumps(read_vocabulary(vocabulary).tokens)), "array<string>")
    words = F.transform(f"`{ids}`", lambda number: tokens[number])
    return encoded.drop(text).withColumn(text, F.coalesce(F.array_join(words, " "), F.lit("")))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    both = decode(encode(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the public word vocabulary."""
    import os

    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary)
