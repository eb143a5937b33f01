"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents become token ids with an end mark; only longer ones are cut. Pieces are dealt
at random into groups of bounded size, and each group is packed by itself: best fit in
falling length first, then a local search over bins that are not full. The search works
from the emptiest bins: it moves a document out, exchanges one for a shorter one, or two for
one, whenever that fills another bin further, so squared fill rises until bins empty. A group wastes
less than a sequence or so, whatever the corpus size.

Defined results: a null text is an empty one, which still holds its end mark; repeated
rows are packed separately; an empty table gives an empty result; only ``doc_id`` and
``text`` are read. Strings that name special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache
from heapq import heappop, heappush
from itertools import chain, combinations

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.session import Tables

LENGTH = 2048
END = 0
#: Pieces packed together in one task.
GROUP = 20_000
RANKS = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++\z|\s+(?!\S)|\s+"""
#: White space as SPLIT knows it, and runs of it so long that the look-ahead could exhaust the matcher's stack.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG = 100_000
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{{LONG},}}")


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The text's token ids and the end mark. A very long run of white space is cut before its last character,
    where SPLIT cuts it too."""
    text = text or ""
    cuts = [m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)] if len(text) > LONG else []
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    ids = [_encoding(path).encode_to_numpy(part, disallowed_special=()) for part in parts]
    return np.concatenate([*ids, [END]]).astype("<u4")


def piece_edges(n: int, length: int) -> list[int]:
    """Where ``n`` ids are cut: every piece is full but the first."""
    return [0, *range((n - 1) % length + 1, n + 1, length)]


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and the token ids
    themselves if asked for."""
    path = os.path.join(tokenizer_dir, RANKS)

    def cut(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, path)
                edges = piece_edges(len(ids), length)
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    own = ids[a:b]
                    out.append((doc, piece, a, b - a, zlib.crc32(own.tobytes()), *([own.astype(np.int32)] * with_ids)))
            yield pd.DataFrame(out, columns=names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item: longest first, each in the fullest bin that still takes it."""
    bins, n, with_room, mask = np.zeros(len(lengths), dtype=np.int64), 0, [[] for _ in range(room + 1)], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = mask >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                mask &= ~(1 << left)
        else:
            left, chosen, n = room, n, n + 1
        bins[i] = chosen
        if left > size:
            with_room[left - size].append(chosen)
            mask |= 1 << (left - size)
    return bins


class _Search:
    """Moves and exchanges between bins that are not full. What another bin could give back for something larger
    is listed by its size plus that bin's free room, the largest size the bin could take for it; giving back
    nothing has size 0. So one look at a range of ``least`` finds the best exchange among all bins."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, room: int):
        self.lengths, self.room = lengths.tolist(), room
        self.free = (room - np.bincount(bins, weights=lengths).astype(np.int64)).tolist()
        self.members: list[set[int]] = [set() for _ in self.free]
        for i, bin_ in enumerate(bins.tolist()):
            self.members[bin_].add(i)
        self.version = [0] * len(self.free)
        self.backs: list[list] = [[] for _ in range(room + 1)]  # heaps of (size, bin, item or -1, the bin's version)
        self.least = np.full(room + 1, room + 1)
        for bin_ in range(len(self.free)):
            self._list(bin_)

    def _list(self, bin_: int) -> None:
        free = self.free[bin_]
        if 0 < free < self.room:
            for size, i in [(0, -1), *((self.lengths[i], i) for i in self.members[bin_])]:
                heappush(self.backs[size + free], (size, bin_, i, self.version[bin_]))
                self.least[size + free] = min(self.least[size + free], size)

    def _best(self, size: int, source_free: int) -> tuple | None:
        """The smallest thing to get back for ``size`` that leaves the other bin fuller than the source was."""
        while True:
            at = size + int(self.least[size:size + source_free].argmin())
            if self.least[at] >= size:
                return None
            heap = self.backs[at]
            if heap and heap[0][3] == self.version[heap[0][1]]:
                return heap[0]
            if heap:
                heappop(heap)
            self.least[at] = heap[0][0] if heap else self.room + 1

    def step(self, source: int) -> bool:
        """One move out of bin ``source`` that fills another bin further; False if there is none."""
        self.version[source] += 1
        own = sorted(self.members[source], key=lambda i: (-self.lengths[i], i))
        found = None
        for give in chain(((i,) for i in own), combinations(own, 2)):
            size = sum(self.lengths[i] for i in give)
            found = self._best(size, self.free[source])
            if found:
                back, target, item, _ = found
                self.version[target] += 1
                self.members[source].difference_update(give)
                self.members[target].update(give)
                if item >= 0:
                    self.members[target].remove(item)
                    self.members[source].add(item)
                self.free[source] += size - back
                self.free[target] -= size - back
                self._list(target)
                break
        self._list(source)
        return found is not None


def pack(lengths: np.ndarray, room: int = LENGTH) -> np.ndarray:
    """The bin of each item: best fit, then local search until the total allows no fewer bins or no
    exchange out of any bin raises the squared fill."""
    bins = best_fit(lengths, room)
    fewest, used = -(-int(lengths.sum()) // room), len(np.unique(bins))
    if used <= fewest:
        return bins
    search, moved = _Search(lengths, bins, room), True
    while moved and used > fewest:
        moved = False
        for source in sorted(range(len(search.free)), key=lambda k: -search.free[k]):
            while used > fewest and 0 < search.free[source] < room and search.step(source):
                moved = True
                used -= search.free[source] == room
    for bin_, members in enumerate(search.members):
        bins[list(members)] = bin_
    return bins


def pack_pieces(pieces: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """The given pieces with their ``sequence_id`` and gapless ``offset`` in it."""
    kept = saved(pieces, "pack-pieces")
    groups = max(1, round(kept.count() / group))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        bins = pack(frame["length"].to_numpy(), length)
        frame["sequence_id"] = frame.pop("group").to_numpy(np.int64) * 2**32 + bins
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return frame

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (kept.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(tokenized_pieces(docs, folder, length, with_ids), length)


def pack_in_order(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, group: int = GROUP // 4) -> DataFrame:
    """Whole training sequences, packed from neighbours: each task packs its own documents, ``group`` pieces at
    a time, so the order of shuffled shards is kept up to a group, copies that lie apart stay apart, and no row
    moves. One row per sequence: ``sequence_id``, its token ``ids``, and the ``pieces`` they come from in turn."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)

    def sequences(pieces: list[tuple], first: int) -> pd.DataFrame:
        bins = pack(np.array([len(ids) for *_, ids in pieces]), length)
        held: dict[int, list] = {}
        for bin_, piece in zip(bins.tolist(), pieces):
            held.setdefault(bin_, []).append(piece)
        return pd.DataFrame({
            "sequence_id": np.arange(first, first + len(held)),
            "ids": [np.concatenate([ids for *_, ids in own]) for own in held.values()],
            "pieces": [[{"doc_id": d, "piece": p, "start": s, "length": len(ids)} for d, p, s, ids in own] for own in held.values()]})

    def fill(batches):
        pieces, done = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, path).astype(np.int32)
                edges = piece_edges(len(ids), length)
                pieces += [(None if pd.isna(doc) else int(doc), k, a, ids[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                if len(pieces) >= group:
                    yield (out := sequences(pieces, done))
                    pieces, done = [], done + len(out)
        if pieces:
            yield sequences(pieces, done)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        fill, "sequence_id long, ids array<int>, pieces array<struct<doc_id:long,piece:int,start:long,length:long>>")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document of a corpus folder."""
    return pack_documents(Tables(spark, folder)["documents"])
