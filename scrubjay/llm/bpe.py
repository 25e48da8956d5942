"""Byte-level BPE encoding and decoding with a published rank file.

Possible merges wait in a queue ordered by merge rank: buckets of positions in a
linked list of parts, and maps of 64 bits above them, in which the first set bit
leads to the lowest bucket in constant time.  A merge doesn't search for the entries
that it outdates; they are skipped when their turn comes.  So a pre-token of n bytes
takes O(n) queue steps, however long it is.

Short pre-tokens share one queue with buckets of 64 ranks: all words with an entry in
the lowest bucket take their own next merge at once, as arrays.  A long pre-token has
a queue to itself with a bucket for each rank.

Words repeat a lot, so each Python worker keeps the ids of the blank-separated
chunks that it has met lately.  Of more than ``CHUNKS_KEPT``, those that several groups of
texts have held stay.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, text_or_empty

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Unicode's White_Space characters, as the contents of a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
             rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CHUNKS_KEPT = 500_000
LONGEST_SHARED = 256
CHARACTERS_AT_ONCE = 4_000_000


class Bits:
    """Three levels of 64-bit maps over the numbers below 262,144."""

    def __init__(self):
        self.top, self.middle, self.low = 0, {}, {}

    def set(self, i: int) -> None:
        self.low[i >> 6] = self.low.get(i >> 6, 0) | 1 << (i & 63)
        self.middle[i >> 12] = self.middle.get(i >> 12, 0) | 1 << (i >> 6 & 63)
        self.top |= 1 << (i >> 12)

    def first(self) -> int:
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        return b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1

    def clear(self, i: int) -> None:
        self.low[i >> 6] &= ~(1 << (i & 63))
        if not self.low[i >> 6]:
            self.middle[i >> 12] &= ~(1 << (i >> 6 & 63))
            if not self.middle[i >> 12]:
                self.top &= ~(1 << (i >> 12))


class Codec:
    """Encodes texts to ids and decodes ids to bytes for one vocabulary."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if max(ranks.values()) >= 1 << 18:
            raise ValueError("the rank queue holds ranks below 262,144")
        self.token = dict(zip(ranks.values(), ranks.keys()))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = sorted((ranks[t[:i]] << 18 | ranks[t[i:]], r) for t, r in ranks.items()
                        for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([pair for pair, _ in halves], np.int64)
        self.merged = np.array([rank for _, rank in halves], np.int32)
        self.find = regex.compile(PRE_TOKEN).findall
        self.cut = regex.compile(rf" (?=[^{SPACE}])").split
        self.blank_run = regex.compile(rf" (?:[{SPACE}]|\Z)").search
        self.known: dict[str, bytes] = {}
        self.met_once: set[str] = set()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token of any length."""
        get = self.ranks.get
        if (whole := get(piece)) is not None:
            return [whole]
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        waiting = [-1] * n  # by start of a part: rank of merging it with the next part
        buckets: dict[int, list[int]] = {}
        bits = Bits()

        def push(start: int, end: int) -> None:
            rank = waiting[start] = get(piece[start:end], -1)
            if rank in buckets:
                heappush(buckets[rank], start)
            elif rank >= 0:
                buckets[rank] = [start]
                bits.set(rank)

        for i in range(n - 1):
            push(i, i + 2)
        while bits.top:
            rank = bits.first()
            start = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                bits.clear(rank)
            if waiting[start] != rank:
                continue
            joined = after[start]
            end = after[start] = after[joined]
            waiting[joined] = waiting[start] = -1
            if end < n:
                before[end] = start
                push(start, after[end])
            if before[start] >= 0:
                push(before[start], end)
        ids, i = [], 0
        while i < n:
            ids.append(get(piece[i:after[i]]))
            i = after[i]
        return ids

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging two tokens, -1 where the vocabulary lacks the result."""
        key = left.astype(np.int64) << 18 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], np.int32(-1))

    def merge_many(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short pre-tokens, one after the other, and where each one's ids end."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(sizes.sum())
        word = np.append(np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), np.int32(-1))
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        waiting = np.full(n + 1, -1, np.int32)
        buckets: dict[int, list[np.ndarray]] = {}
        bits = Bits()

        def push(left: np.ndarray, right: np.ndarray) -> None:
            inside = word[left] == word[right]
            left, right = left[inside], right[inside]
            rank = waiting[left] = self.rank_of(token[left], token[right])
            left, bucket = left[rank >= 0], (rank[rank >= 0] >> 6).astype(np.int16)
            order = np.argsort(bucket, kind="stable")
            left, bucket = left[order], bucket[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(left)])
            for b, part in zip(bucket[starts].tolist(), np.split(left, starts[1:])):
                if b in buckets:
                    buckets[b].append(part)
                else:
                    buckets[b] = [part]
                    bits.set(b)

        if n > 1:
            push(np.arange(n - 1, dtype=np.int32), np.arange(1, n, dtype=np.int32))
        while bits.top:
            b = bits.first()
            at = np.concatenate(buckets.pop(b))
            at = at[waiting[at] >> 6 == b]
            if not len(at):
                bits.clear(b)
                continue
            # Each word's lowest rank, and the leftmost place of it; the other places wait on.
            key = np.sort(word[at].astype(np.int64) << 38 | (waiting[at].astype(np.int64) & 63) << 32 | at)
            at = key.astype(np.int32)
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            rest, at = at[~first], at[first]
            if len(rest):
                buckets[b] = [rest]
            else:
                bits.clear(b)
            joined = after[at]
            end = after[joined]
            token[at] = waiting[at]
            after[at], before[end] = end, at
            waiting[at] = waiting[joined] = -1
            word[joined] = -2
            previous = before[at]
            inner = previous >= 0
            push(np.append(at, previous[inner]), np.append(end, at[inner]))
        alive = word[:n] >= 0
        return token[:n][alive], np.cumsum(np.bincount(word[:n][alive], minlength=len(pieces)))

    def learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks that aren't known yet."""
        short = [chunk for chunk in chunks if len(chunk) <= LONGEST_SHARED]
        pieces, ends = [], [0]
        for chunk in short:
            pieces += self.find(chunk)
            ends.append(len(pieces))
        ids, stops = self.merge_many(list(map(str.encode, pieces)))
        packed, stops = ids.astype("<u4").tobytes(), np.append(0, 4 * stops)[ends].tolist()
        found = {chunk: packed[a:b] for chunk, a, b in zip(short, stops, stops[1:])}
        for chunk in chunks:
            if len(chunk) > LONGEST_SHARED:
                ids = [i for piece in self.find(chunk) for i in self.merge(piece.encode())]
                found[chunk] = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers.

        A blank before a character that is no white space always starts a
        pre-token, so a text may be cut there and its chunks looked up.
        """
        cut = []
        for text in texts:
            first, *rest = self.cut(text) if self.blank_run(text) else text.split(" ")
            cut.append([first, *[" " + chunk for chunk in rest]])
        met = set().union(*cut)
        self.met_once -= met
        if len(self.known) > CHUNKS_KEPT:
            for chunk in self.met_once if len(self.met_once) > CHUNKS_KEPT // 4 else list(self.known):
                del self.known[chunk]
            self.met_once = set()
        new = met - self.known.keys()
        self.known |= self.learn(list(new))
        self.met_once |= new
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        get = self.token.__getitem__
        return [b"".join(map(get, np.frombuffer(one, "<u4").tolist())) for one in ids]


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _in_parts(values: pa.Array, apply) -> pa.Array:
    """``apply`` over lists of values of bounded total size; nulls stay null."""
    out, part, size = [], [], 0
    for value in values:
        value = value.as_py()
        part.append(value)
        size += len(value or "")
        if size >= CHARACTERS_AT_ONCE:
            out.append(_results(part, apply))
            part, size = [], 0
    return pa.concat_arrays([*out, _results(part, apply)])


def _results(part: list, apply) -> pa.Array:
    done = iter(apply([value for value in part if value is not None]))
    return pa.array([None if value is None else next(done) for value in part], pa.binary())


def rank_file_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(text: Column, rank_path: str) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers in a
    binary column.  Special-token strings are ordinary text.  Null gives null, an
    empty text gives no ids.  The rank file is read once, by the caller's process."""
    with open(rank_path, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def encoded(values: pa.Array) -> pa.Array:
        return _in_parts(values, _codec(ranks).encode)

    return encoded(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The bytes that packed token ids stand for; null gives null."""
    with open(rank_path, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def decoded(values: pa.Array) -> pa.Array:
        return _in_parts(values, _codec(ranks).decode)

    return decoded(ids)


def tokenised(docs: DataFrame, rank_path: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, token_ids (packed) and the decoded bytes.

    Null texts count as empty; repeated rows stay; other columns are left out.
    """
    ids = docs.select("doc_id", encode(text_or_empty(), rank_path).alias("token_ids"))
    return ids.withColumn("decoded", decode(F.col("token_ids"), rank_path))


def document_tokens(spark: SparkSession, base_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes,
    by which a corpus and its tokenised copy can be compared without moving either."""
    return tokenised(read_documents(spark, base_dir), rank_file_path(tokenizer_dir)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
