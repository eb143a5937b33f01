"""How the tokens of two vocabularies line up over a corpus.

Each text is encoded twice, A by a byte-level vocabulary and B by a sentence-piece vocabulary,
and the tokens' ends are laid over the same bytes. Where tokens of both end together, a group
ends. Most groups hold one token of each, so the ends are followed along a diagonal: at the
current shift between the two indexes, ever longer stretches are compared at once, as long as
they agree. A group of another shape is settled by itself and sets the next shift.

The last tokens of a group are linked. How often each pair of ids is linked is counted over the
whole corpus. The most frequent pairs, up to a fixed number, are looked up in every task; the
links of all others find their counts by a join.

Defined results: texts that are null or empty, and texts that a vocabulary does not give back
byte for byte, have no tokens; strings that name special tokens are ordinary text; repeated
rows count each; an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bookingflow.llm.packing import RANKS, token_ids
from bookingflow.llm.saved import saved
from bookingflow.session import Tables

PIECES = "piece_bpe_32k.model"
#: Ends compared at first on a diagonal.
FIRST = 4
#: Texts that a task encodes together.
TEXTS = 200
#: Pairs of ids whose counts every task holds.
HELD = 300_000
#: Links that one counting step of a task takes together.
STEP = 2_000_000


class _Vocabulary:
    """The bytes of each id, their number, and the id as text before a comma and before another mark, in 8 bytes
    that end in zeros."""

    def __init__(self, tokens: list[bytes], mark: str):
        self.tokens, self.sizes = tokens, np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.listed, self.closed = (
            np.frombuffer(b"".join(f"{i}{after}".encode().ljust(8, b"\0") for i in range(len(tokens))), np.uint64)
            for after in (",", mark))

    def gives(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


@cache
def byte_level(folder: str) -> _Vocabulary:
    with open(os.path.join(folder, RANKS), "rb") as lines:
        return _Vocabulary([base64.b64decode(line.split()[0]) for line in lines], "|")


@cache
def sentence_pieces(folder: str) -> tuple[_Vocabulary, SentencePieceProcessor]:
    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return _Vocabulary([bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)], ";"), model


def encoded(texts: list[str | None], folder: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the ids of the A and of the B tokens of a space and the text. One vocabulary encodes all texts
    before the other starts, so that its tables stay in the processor's cache."""
    of_a, (of_b, model) = byte_level(folder), sentence_pieces(folder)
    ranks, none = os.path.join(folder, RANKS), np.empty(0, np.int64)
    all_a = [token_ids(" " + text, ranks)[:-1] if text else none for text in texts]
    all_b = [model.encode(text, num_threads=1) if text else [] for text in texts]
    out = []
    for text, a, b in zip(texts, all_a, all_b):
        data = (" " + text).encode("utf-8", "replace") if text else b""
        given = of_b.gives(b, data) and of_a.gives(a.tolist(), data)
        out.append((a, np.fromiter(b, np.int64, len(b))) if given else (none, none))
    return out


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two lists of ends, both rising to the same last one, where they agree: (from, to, from, to) for each
    stretch of groups of one token each, whose first ends are equal, and for each other group."""
    out, i, j, last = [], 0, 0, len(a)
    while i < last:
        x, y = a[i], b[j]
        k, m = i + 1, j + 1
        if x == y:
            step = FIRST
            while k < last and a[k:k + step] == b[m:m + step]:
                k, m, step = k + step, m + step, 2 * step
            while step > 1:  # the ends part within the last stretch tried
                step //= 2
                if k < last and a[k:k + step] == b[m:m + step]:
                    k, m = k + step, m + step
            k, m = min(k, last), min(m, len(b))
        else:
            while x != y:
                if x < y:
                    x = a[k]
                    k += 1
                else:
                    y = b[m]
                    m += 1
        out.append((i, k, j, m))
        i, j = k, m
    return out


def _last_of_groups(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` tokens end a group: all but those before the last one of a stretch from start to stop."""
    change = np.zeros(n, np.int8)
    change[starts] += 1
    change[stops - 1] -= 1
    return change.cumsum(dtype=np.int8) == 0


def token_groups(a: np.ndarray, b: np.ndarray, folder: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All groups of A and B ids as text, and the last A and B id of each."""
    of_a, of_b = byte_level(folder), sentence_pieces(folder)[0]
    ends_a, ends_b = of_a.sizes[a].cumsum(), of_b.sizes[b].cumsum()
    runs = np.fromiter(chain.from_iterable(aligned(ends_a.tolist(), ends_b.tolist())), np.int64).reshape(-1, 4)
    i, i2, j, j2 = runs[ends_a[runs[:, 0]] != ends_b[runs[:, 2]]].T  # the rest are groups of one token each
    last_a, last_b = _last_of_groups(len(a), i, i2), _last_of_groups(len(b), j, j2)
    # An A token stands after all A tokens before it and the B tokens of the groups before its own.
    of_earlier = np.r_[0, np.flatnonzero(last_b) + 1]
    is_a = np.zeros(len(a) + len(b), bool)
    is_a[np.arange(len(a)) + of_earlier[last_a.cumsum() - last_a]] = True
    text = np.empty(len(is_a), np.uint64)
    text[is_a] = np.where(last_a, of_a.closed[a], of_a.listed[a])
    text[~is_a] = np.where(last_b, of_b.closed[b], of_b.listed[b])
    return text.tobytes().translate(None, b"\0")[:-1], a[last_a], b[last_b]


def linked_documents(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document row with its token and group counts, a digest of its groups, and the linked ids."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, out = batch.iloc[at:at + TEXTS], []
                for row, doc, (a, b) in zip(part["row"], part["doc_id"], encoded(part["text"].tolist(), folder)):
                    groups, last_a, last_b = token_groups(a, b, folder)
                    digest = hashlib.sha256(groups).hexdigest() if groups else ""
                    out.append((row, doc, len(a), len(b), len(last_a), digest,
                                last_a.astype(np.int32), last_b.astype(np.int32)))
                yield pd.DataFrame(out, columns=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInPandas(
        link, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>")


def _pairs(part: pd.DataFrame) -> np.ndarray:
    """The linked pairs of all rows in turn, each as one number."""
    sides = [np.concatenate([np.empty(0, np.int64), *part[side]]).astype(np.int64) for side in "ab"]
    return sides[0] << 32 | sides[1]


def _steps(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in runs of rows with about STEP links."""
    for _, part in batch.groupby((batch["a"].map(len).cumsum() // STEP).to_numpy(), sort=False):
        yield part


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair`` of ids, its number of links ``n``, and ``best``: no other A id is linked more often with its B id."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _steps(batch):
                pairs, n = np.unique(_pairs(part), return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    counts = saved(linked.select("a", "b").mapInPandas(count, "pair long, n long").groupBy("pair")
                   .agg(F.sum("n").alias("n")), "token-pairs")
    b = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("b")
    top = counts.groupBy(b).agg(F.max("n").alias("top"))
    return counts.select("*", b).join(top, "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def token_alignment(docs: DataFrame, tokenizer_dir: str | None = None, held: int = HELD) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    of the most frequent pair of their B id), ``count_sum`` (corpus-wide counts of all links), ``groups_sha256``.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    linked = saved(linked_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "token-links")
    counts = saved(pair_counts(linked), "token-pair-counts")
    common = counts.orderBy(F.desc("n"), "pair").limit(held).toPandas().sort_values("pair")
    known, n, best = (common[c].to_numpy() for c in ("pair", "n", "best"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _steps(batch):
                pairs = _pairs(part)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                ends = np.cumsum(part["a"].map(len).to_numpy())
                sums = [np.r_[0, np.cumsum(np.where(found, x[at], 0) if len(known) else np.zeros(len(pairs)))]
                        for x in (best.astype(np.int64), n)]
                starts = np.r_[0, ends[:-1]]
                out = part.drop(columns=["a", "b"])
                out["n_best"], out["count_sum"] = (s[ends] - s[starts] for s in sums)
                out["rare"] = [pairs[a:b][~found[a:b]] for a, b in zip(starts, ends)]
                yield out

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long, rare array<long>"
    looked_up = saved(linked.mapInPandas(look_up, schema), "token-sums")
    rare = (looked_up.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "pair").groupBy("row").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                F.sum(F.col("times") * F.col("n")).alias("more")))
    return looked_up.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document of a corpus folder."""
    return token_alignment(Tables(spark, folder)["documents"])
