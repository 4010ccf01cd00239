"""Byte-level BPE encoding and decoding with a published rank file.

Bytes are mapped to Latin-1 characters, so one Aho-Corasick automaton finds
the longest tokens that follow each other in a part. The encoder walks from
longest match to longest match and steps back whenever two neighbours could not
stand next to each other after merging; only then are matches looked up at
other places. That test is remembered for each pair of tokens. The only
sequence that passes it throughout is the one that merging by rank gives, and
each position is given up at most once.
"""

from __future__ import annotations

import base64
import math
import os
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import chunks, memory
from courtside.llm.chunks import ChunkEncoder
from courtside.llm.common import read_table
from courtside.llm.memory import released
from courtside.session import ship_by_value

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pairs of tokens that one task remembers.
PAIRS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder for one table of ranks, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.found = ahocorasick.Automaton()
        for token in ranks:
            self.found.add_word(token.decode("latin-1"), len(token))
        self.found.make_automaton()
        self.most = max(map(len, ranks))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.prefixes: dict[bytes, int] = {}
        self.halves: dict[bytes, list[bytes]] = {}
        #: Whether every token seen so far is the merge of two tokens of lower rank.
        self.regular = True

    def merge(self, part: bytes, below: float = math.inf) -> list[bytes]:
        """Merge the neighbours of lowest rank, leftmost first, until none in the table has a rank under ``below``."""
        tokens = [part[i:i + 1] for i in range(len(part))]
        rank_of = self.ranks.get
        ranked = [rank_of(part[i:i + 2], math.inf) for i in range(len(part) - 1)]
        while ranked and (least := min(ranked)) < below:
            i = ranked.index(least)
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            del ranked[i]
            if i:
                ranked[i - 1] = rank_of(tokens[i - 1] + tokens[i], math.inf)
            if i < len(ranked):
                ranked[i] = rank_of(tokens[i] + tokens[i + 1], math.inf)
        return tokens

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging the two tokens' bytes gives the two tokens again."""
        fits = self.pairs.get((left, right))
        if fits is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            fits = self.pairs[left, right] = self.stay_apart(left, right)
        return fits

    def halves_of(self, token: bytes) -> list[bytes]:
        """The two tokens that are merged last to give ``token``; a single byte has no halves."""
        halves = self.halves.get(token)
        if halves is None:
            halves = self.halves[token] = self.merge(token, self.ranks[token]) if len(token) > 1 else []
            self.regular = self.regular and len(halves) in (0, 2)
        return halves

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Undo the merges next to the border, latest first, and look for an earlier merge across it."""
        ranks, a, b, limit = self.ranks, left, right, math.inf
        before, after = self.halves_of(a), self.halves_of(b)
        while self.regular and ranks.get(a + b, math.inf) >= limit:
            if before and (not after or ranks[a] > ranks[b]):
                limit, a = ranks[a], before[1]
                before = self.halves_of(a)
            elif after:
                # Of equal merges the leftmost comes first, so one across the border precedes one behind it.
                limit, b = ranks[b] + 1, after[0]
                after = self.halves_of(b)
            else:
                return True
        return not self.regular and self.merge(left + right) == [left, right]

    def shorter(self, token: bytes) -> int:
        """Length of the longest shorter token that ``token`` starts with, or 0."""
        size = self.prefixes.get(token)
        if size is None:
            size = next((n for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), 0)
            self.prefixes[token] = size
        return size

    def encode_part(self, text: str) -> bytes:
        """Ids of one match of the split pattern, as little-endian unsigned 32-bit integers."""
        part = text.encode("utf-8", "replace")
        return b"".join([self.ranks[t].to_bytes(4, "little") for t in self.tokens_of(part)])

    def tokens_of(self, part: bytes) -> list[bytes]:
        """The tokens that merging by rank leaves of ``part``."""
        if part in self.ranks:
            return [part]
        letters = part.decode("latin-1")
        longest, at = {}, 0
        for last, _ in self.found.iter_long(letters):
            longest[at] = last + 1 - at
            at = last + 1
        out: list[bytes] = []
        dead: set[int] = set()
        known, prefixes, end = self.pairs.get, self.prefixes.get, len(part)
        at, size = 0, longest[0]
        while at < end:
            while size:
                token = part[at:at + size]
                if at + size not in dead:
                    fits = known((out[-1], token)) if out else True
                    if fits or fits is None and self.compatible(out[-1], token):
                        break
                size = prefixes(token)
                if size is None:
                    size = self.shorter(token)
            if size:
                out.append(token)
                at += size
                size = longest.get(at) or self.longest(letters[at:at + self.most])
            else:
                dead.add(at)
                token = out.pop()
                at -= len(token)
                size = self.shorter(token)
        return out

    def longest(self, letters: str) -> int:
        """Length of the longest token that ``letters`` start with, or 0."""
        start = letters[:self.found.longest_prefix(letters)].encode("latin-1")
        return len(start) if start in self.ranks else self.shorter(start)


def decode_ids(tokens: dict[int, bytes], ids: bytes | None) -> bytes:
    """The bytes of little-endian unsigned 32-bit ids, where ``tokens`` has each id's bytes."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


class Codec:
    """Column functions that encode texts to ids and decode ids to bytes."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        ship_by_value(sys.modules[__name__], chunks, memory)
        self.encode, self.decode = _functions(spark.sparkContext.broadcast(ranks))


def _functions(ranks: Broadcast):
    @F.arrow_udf("binary")
    @released
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(BytePairs(ranks.value).encode_part)
        for texts in batches:
            yield pa.array(encoder.encode(texts.to_pylist()), pa.binary())

    @F.arrow_udf("binary")
    @released
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for ids in batches:
            yield pa.array([decode_ids(tokens, x) for x in ids.to_pylist()], pa.binary())

    return encode, decode


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with its token ids as ``ids`` and the decoded bytes.

    ``ids`` holds little-endian unsigned 32-bit integers. Null counts as an
    empty text and has no ids.
    """
    codec = Codec(docs.sparkSession, read_ranks(ranks_path))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       codec.encode(F.col(text)).alias("ids"))
    return rows.withColumn("decoded", codec.decode(F.col("ids")))


def token_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids) of each document, ready for training."""
    return encode_documents(docs, ranks_path).select(
        "row.doc_id", "row.lang", "row.source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def document_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to.

    ``tokenizers`` is the folder of the rank file, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), path).select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
