"""Two tokenizers' tokens of the same text, aligned where both end at the same byte.

Within a task, everything is an Arrow table: the token lists of a block of texts are flattened next to the
index of their text, running sums of token lengths give the byte at which each token ends, and a hash join on text
and end finds the tokens that end together. Spark adds up how often each pair of token ids is linked.

Two linked tokens end at the same byte, so one's bytes end with the other's. The vocabularies alone decide how
many such pairs exist (some 400,000 for public ones of 50,000 and 32,000 tokens), however large the corpus is. That is why their
counts may be sent to every task.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.bpe import byte_letters, in_blocks
from ledgerlake.llm.storage import stored

#: How byte-level vocabularies cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with more characters than this are left to the slower library, whose split has no limit on white space.
LONG_TEXT = 500_000
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
           "links array<int>")


class ByteTokens:
    """A byte-level vocabulary from a tokenizer's JSON text. Special tokens are never made."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        if parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level vocabulary without a normalizer")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in parsed["model"]["vocab"].items()
                 if all(letter in byte_of for letter in token)}
        added = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        ranks = {token: number for token, number in ranks.items() if number not in added}
        by_id = {number: token for token, number in ranks.items()} | added
        self.bytes = pa.array([by_id.get(k, b"") for k in range(1 + max(by_id))], pa.large_binary())
        self.fast = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spec = spec

    @cached_property
    def whole(self) -> tokenizers.Tokenizer:
        """The slower library, loaded when a text needs it."""
        library = tokenizers.Tokenizer.from_str(self.spec)
        library.encode_special_tokens = True
        return library

    def encode(self, texts: list[str]) -> pa.ListArray:
        ids = [self.fast.encode_to_numpy(f" {t}", disallowed_special=()) if len(t) <= LONG_TEXT
               else np.array(self.whole.encode(f" {t}", add_special_tokens=False).ids, np.uint32) for t in texts]
        upto = np.concatenate(([0], np.cumsum([len(part) for part in ids], dtype=np.int64)))
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        return pa.LargeListArray.from_arrays(pa.array(upto), pa.array(flat.astype(np.int32)))


class PieceTokens:
    """A vocabulary of pieces with byte fallback, from a model file's bytes; a space is put before each text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(self.model.id_to_piece(k)[3:5], 16)]) if self.model.is_byte(k)
                  else self.model.id_to_piece(k).replace("▁", " ").encode() for k in range(self.model.get_piece_size())]
        self.bytes = pa.array(pieces, pa.large_binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self.model.encode(texts, num_threads=1), pa.large_list(pa.int32()))


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) + b


class Vocabularies:
    """Both vocabulary files' contents, and every pair of ids that can be linked, in ascending order."""

    def __init__(self, byte_vocabulary: str, piece_model: str) -> None:
        with open(byte_vocabulary, encoding="utf-8") as spec, open(piece_model, "rb") as model:
            self.files = spec.read(), model.read()
        a, b = (side.bytes.to_pylist() for side in self.load())
        known = [dict(zip(side, range(len(side)))) for side in (a, b)]
        pairs = {(i, known[1][t[k:]]) for i, t in enumerate(a) for k in range(len(t)) if t[k:] in known[1]}
        pairs |= {(known[0][t[k:]], i) for i, t in enumerate(b) for k in range(len(t)) if t[k:] in known[0]}
        # Tokens of either side that are spelled alike (a byte and its letter) have pairs of their own.
        twins = [{t: [i for i, other in enumerate(side) if other == t] for t, n in Counter(side).items() if n > 1} for side in (a, b)]
        for i, j in [*pairs]:
            pairs.update((x, y) for x in twins[0].get(a[i], [i]) for y in twins[1].get(b[j], [j]))
        self.pairs = np.sort(paired(*np.array([*pairs], np.int64).reshape(-1, 2).T))

    def load(self) -> tuple[ByteTokens, PieceTokens]:
        return ByteTokens(self.files[0]), PieceTokens(self.files[1])


def spelled(tokens: pa.ListArray, words: pa.Array, joiner: pa.Scalar) -> pa.Array:
    """Each list of ids as one value: the ids' ``words`` joined."""
    return pc.binary_join(pa.LargeListArray.from_arrays(tokens.offsets, words.take(tokens.values)), joiner)


def token_ends(tokens: pa.ListArray, words: pa.Array, side: str) -> pa.Table:
    """One row per token: its text's index, the byte at which it ends in that text, its id and its place in the block."""
    text, ids = pc.list_parent_indices(tokens), pc.list_flatten(tokens)
    upto = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.binary_length(words).take(ids).cast(pa.int64()))])
    before = upto.take(tokens.offsets)  # bytes of the texts before each text
    end = pc.subtract(upto.slice(1), before.take(text))
    return pa.table({"text": text, "end": end, side: ids, f"{side}_place": pa.array(np.arange(len(ids)))})


def align(texts: pa.Array, a: ByteTokens, b: PieceTokens, decimals: pa.Array, pairs: np.ndarray) -> list[pa.Array]:
    """The columns of ALIGNED after ``doc_id`` for one block of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    plain = texts.to_pylist()
    both = [a.encode(plain), b.encode(plain)]
    nothing, space = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    wanted = pc.binary_join_element_wise(nothing, texts.cast(pa.large_binary()), space)
    kept = pc.greater(pc.binary_length(texts), 0)
    for side, tokens in zip((a, b), both):
        kept = pc.and_(kept, pc.equal(spelled(tokens, side.bytes, nothing), wanted))
    both = [pc.if_else(kept, tokens, pa.scalar([], tokens.type)) for tokens in both]
    both = [pa.LargeListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.list_value_length(t))]),
                                          pc.list_flatten(t)) for t in both]
    links = token_ends(both[0], a.bytes, "a").join(token_ends(both[1], b.bytes, "b"), ["text", "end"], join_type="inner",
                                                   use_threads=False).sort_by("a_place").combine_chunks()
    # Every link closes a group, and a text's last tokens end together, so links cut the block's tokens into groups.
    sides = []
    for tokens, side in zip(both, "ab"):
        cuts = pa.concat_arrays([pa.array([0], pa.int64()), *pc.add(links[f"{side}_place"], 1).chunks])
        sides.append(pc.binary_join(pa.LargeListArray.from_arrays(cuts, decimals.take(tokens.values)), pa.scalar(",", pa.large_string())))
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    upto = pa.array(np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1)))
    digests = [sha256(memoryview(g.as_buffer())).hexdigest() if len(g.as_buffer()) else ""
               for g in pc.binary_join(pa.LargeListArray.from_arrays(upto, groups), pa.scalar(";", pa.large_string()))]
    codes = np.searchsorted(pairs, paired(links["a"].to_numpy(), links["b"].to_numpy())).astype(np.int32)
    linked = pa.ListArray.from_arrays(upto.cast(pa.int32()), pa.array(codes))
    return [pc.list_value_length(both[0]), pc.list_value_length(both[1]), pc.list_value_length(linked).cast(pa.int64()),
            pa.array(digests, pa.string()), linked]


def aligned_tokens(docs: DataFrame, vocabularies: Vocabularies, block_chars: int = 300_000) -> DataFrame:
    """Encode every text with both vocabularies and link the tokens that end together.

    ``docs`` has ``doc_id`` and ``text``. Returns per row: ``doc_id``, the numbers of tokens, ``n_groups`` (runs of tokens between bytes where both
    sides end), ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2``, or '' without tokens), and ``links``: for each pair of linked tokens, the
    place of their ids in ``vocabularies.pairs``. NULL and empty texts have no tokens, nor have those that a vocabulary can't spell exactly.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = known.value.load()
        decimals = pa.array([str(k) for k in range(max(len(a.bytes), len(b.bytes)))], pa.large_string())
        names = [part.split()[0] for part in ALIGNED.split(", ")]
        for batch in batches:
            for part in in_blocks(batch, "text", block_chars):
                columns = align(part.column("text"), a, b, decimals, known.value.pairs)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def with_few_links(batches: Iterator[pa.RecordBatch], most: int = 250_000) -> Iterator[pa.RecordBatch]:
    """Cut batches of aligned texts into runs of rows with about ``most`` links."""
    for batch in batches:
        upto = np.cumsum(pc.list_value_length(batch.column("links")).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(upto):
            last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: ``pair`` and ``times``.

    A task counts its own links first and hands over one row per pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int32()), "times": pa.array([], pa.int64())})
        for batch in with_few_links(batches):
            part = pa.table({"pair": pc.list_flatten(batch.column("links"))}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            total = pa.concat_tables([total, part.select(["pair", "count_all"]).rename_columns(["pair", "times"])])
            total = total.group_by("pair", use_threads=False).aggregate([("times", "sum")]).select(["pair", "times_sum"]).rename_columns(["pair", "times"])
        yield from total.to_batches()

    return aligned.select("links").mapInArrow(run, "pair int, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))


def with_pair_counts(aligned: DataFrame, counts: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add to each row of ``aligned`` what the corpus-wide :func:`pair_counts` say of its links.

    ``n_links``; ``n_best``, the links whose pair is the commonest of its second id; and ``count_sum``, the sum of their pairs' counts.
    There are at most as many counts as ``vocabularies.pairs``, so they are sent to every task.
    """
    table, b = counts.toArrow(), vocabularies.pairs & 0xFFFFFFFF
    times = np.zeros(len(b), np.int64)
    times[table["pair"].to_numpy()] = table["times"].to_numpy()
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, times)
    known = aligned.sparkSession.sparkContext.broadcast((times == most[b], times))
    plain = [name for name in aligned.columns if name != "links"]
    schema = aligned.select(*plain, *[F.lit(0).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_few_links(batches):
            links = batch.column("links")
            sizes = pc.list_value_length(links).cast(pa.int64())
            upto = np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)))
            at = pc.list_flatten(links).to_numpy()
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))[upto]) for values in known.value]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in plain], sizes, *map(pa.array, sums)], names=schema.names)

    return aligned.mapInArrow(run, schema)


def document_alignment(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    known = Vocabularies(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = stored(aligned_tokens(spark.read.parquet(f"{tables}/documents.parquet"), known), "aligned-tokens")
    return with_pair_counts(aligned, pair_counts(aligned), known).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
