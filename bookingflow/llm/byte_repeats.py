"""Removing byte strings that occur earlier in the corpus, in another document or in the same one.

The repeats are what a suffix array of the corpus shows as neighbours with a long common
prefix. Only equality up to ``width`` bytes matters, so suffixes are ordered no further, and
only by most-significant-digit passes: each pass splits the groups of the last one by the next
digit, and suffixes that are alone in their group leave. What is still grouped after the last
digit are exactly the repeated strings of ``width`` bytes.

Neighbouring suffixes share most of their bytes, so they pass in blocks, one row each. The
digit of a block is a string that all its suffixes hold at the same place. The first pass
takes the least hash of the half-length strings in a suffix's first ``width`` bytes: equal
suffixes have it at the same distance, and neighbours mostly share it. Later passes take blocks
of fewer suffixes around that place, hence longer strings, down to single suffixes. Of
blocks whose bytes are all equal only the first goes on, and only if its digit is in others too.

Only digests travel between documents, and each is reduced to its first document where it
arises, so a passage that many documents share never gathers in one task. Copies of a whole
text are settled by one digest.

Defined results: a null text is empty; texts shorter than ``width`` stay whole; matches never
cross documents; equal rows are one document; rows with the same ``doc_id`` but other texts
take nothing from each other; rows without a ``doc_id`` stay whole and take nothing from
others. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.session import Tables

WIDTH = 100
#: Suffixes of a text that are looked at together.
SLICE = 2**20
#: Suffixes that pass together after the first pass.
BLOCKS = (8, 1)

_BYTES = np.random.default_rng(5).integers(0, 2**63, 256).astype(np.uint64)
_STEP = 0x9E3779B97F4A7C15
_PLACE = np.uint64(SLICE * 2 - 1)


def _text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, built by doubling."""
    hashes, have = _BYTES[data], 1
    while have < length:
        more = min(have, length - have)
        # The last two parts may overlap: the same bytes still give the same hash.
        hashes = hashes[:len(hashes) - more] * np.uint64(pow(_STEP, more, 2**64)) + hashes[more:]
        have += more
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_STEP)
    return hashes ^ (hashes >> np.uint64(32))


def anchored(data: bytes, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The text's suffixes in blocks of neighbours with one anchor, slice by slice: (hash at the anchor, first
    suffix, number of suffixes, place of the anchor) of each block."""
    half, suffixes = width // 2, len(data) - width + 1
    span = width - half + 1
    for at in range(0, suffixes, SLICE):
        part = np.frombuffer(data, np.uint8)[at:at + SLICE + width - 1]
        hashes = _string_hashes(part, half)
        least, have = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while have < span:
            more = min(have, span - have)
            least = np.minimum(least[:len(least) - more], least[more:])
            have += more
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        places = (least[starts] & _PLACE).astype(np.int64)
        yield hashes[places].astype(np.int64), starts + at, np.diff(np.r_[starts, len(least)]), places + at


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Size and digests of each text, its anchors, and those that lie in more than one place of it."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = _text_bytes(text)
                found = [np.unique(a, return_counts=True) for a, _, _, _ in anchored(data, width)]
                anchors, at = np.unique(np.concatenate([np.empty(0, np.int64), *(a for a, _ in found)]), return_inverse=True)
                blocks = np.bincount(at, np.concatenate([np.empty(0, np.int64), *(n for _, n in found)]), len(anchors))
                out.append((doc, crc32(data), len(data), xxhash.xxh3_128_digest(data), hashlib.sha256(data).hexdigest(),
                            anchors, anchors[blocks > 1]))
            yield pd.DataFrame(out, columns=["doc_id", "tag", "n_bytes", "same", "sha256", "anchors", "again"])

    return docs.mapInPandas(sign, "doc_id long, tag long, n_bytes long, same binary, sha256 string, "
                                  "anchors array<long>, again array<long>")


def _blocks(data: bytes, width: int, size: int, given) -> Iterator[tuple[int, int, int, int]]:
    """(digit, first suffix, number of suffixes, anchor) of the given (first suffix, number, anchor) cut to blocks
    of ``size``, which lie at the same distances from every anchor."""
    for start, n, place in given:
        last = start + n - 1
        while last >= start:
            # The block holds the suffixes from ``low`` on that are as near to the anchor as ``high``.
            high = place - (place - last) // size * size
            low = high - size + 1
            first = max(low, start)
            yield xxhash.xxh3_64_intdigest(data[high:low + width]) >> 1, first, last - first + 1, place
            last = low - 1


def _rows(texts: DataFrame, width: int, size: int | None) -> DataFrame:
    """The suffixes to order next, in blocks of at most ``size``: those in ``open``, or without a size those whose
    anchor is in ``chosen``. ``whole`` is a digest of all the block's bytes, or null for stretches of blocks that the
    text held before."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, tag, text, chosen in zip(batch["doc_id"], batch["tag"], batch["text"], batch["chosen"]):
                data, seen = _text_bytes(text), set()
                if size:
                    blocks = _blocks(data, width, size, sorted((r["start"], r["n"], r["place"]) for r in chosen))
                else:
                    blocks = chain.from_iterable(zip(*(x[np.isin(part[0], chosen)].tolist() for x in part))
                                                 for part in anchored(data, width))
                for digit, start, n, place in sorted(blocks, key=itemgetter(1)):
                    whole = xxhash.xxh3_128_digest(data[start:start + n + width - 1])
                    if whole not in seen:
                        seen.add(whole)
                        out.append((digit, whole, doc, tag, start, n, place))
                    elif out[-1][1] is None and out[-1][4] + out[-1][5] == start:
                        out[-1] = (*out[-1][:5], out[-1][5] + n, place)
                    else:
                        out.append((0, None, doc, tag, start, n, place))
            yield pd.DataFrame(out, columns=["digit", "whole", "doc_id", "tag", "start", "n", "place"])

    return texts.mapInPandas(cut, "digit long, whole binary, doc_id long, tag long, start int, n int, place int")


def _pass(rows: DataFrame) -> DataFrame:
    """Per document the blocks that an earlier one holds (``gone``) and those to split further (``open``)."""
    rows = saved(rows, "suffix-blocks")
    groups = saved(rows.where("whole is not null").groupBy("digit", "whole").agg(F.min("doc_id").alias("first")),
                   "suffix-groups")
    several = groups.groupBy("digit").count().where("count > 1").select("digit", F.lit(True).alias("several"))
    block, later = F.struct("start", "n", "place"), F.col("doc_id") > F.col("first")
    ordered = (rows.join(groups.join(several, "digit", "left"), ["digit", "whole"]).where(later | F.col("several"))
               .select("doc_id", "tag", F.when(later, block).alias("gone"), F.when(~later, block).alias("open")))
    repeated = rows.where("whole is null").select("doc_id", "tag", block.alias("gone"), F.lit(None).alias("open"))
    return saved(ordered.unionByName(repeated).groupBy("doc_id", "tag").agg(
        F.collect_list("gone").alias("gone"), F.collect_list("open").alias("open")), "suffix-pass")


def _without(texts: DataFrame, width: int) -> DataFrame:
    """What is left of each text without the strings that start in its ``gone`` blocks."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, tag, text, gone in zip(batch["doc_id"], batch["tag"], batch["text"], batch["gone"]):
                data, rest, end, removed, spans = _text_bytes(text), [], 0, 0, 0
                for start, n in sorted((r["start"], r["n"]) for r in gone):
                    last = start + n + width - 1
                    if start > end or not spans:
                        rest.append(data[end:start])
                        spans, end = spans + 1, start
                    removed += max(last - end, 0)
                    end = max(end, last)
                left = b"".join([*rest, data[end:]])
                out.append((doc, tag, removed, spans, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(out, columns=["doc_id", "tag", "n_removed", "n_spans", "rest_sha256", "rest"])

    return texts.mapInPandas(remove, "doc_id long, tag long, n_removed long, n_spans long, rest_sha256 string, rest binary")


def without_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    the sha256 of the remaining bytes, and ``kept_bytes``, those bytes, where any were removed (else null)."""
    key = ["doc_id", "tag"]
    own = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(_signed(own, width), "suffix-anchors")
    firsts = saved(signed.groupBy("same").agg(F.min("doc_id").alias("original")), "suffix-originals")
    originals = (signed.where(f"n_bytes >= {width}").alias("s").join(firsts.alias("f"), "same")
                 .where("doc_id = original").select(*key, "anchors", "again"))

    anchors = originals.select(*key, F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    marks = saved(anchors.join(shared, "anchor").select(*key, "anchor")
                  .unionByName(originals.select(*key, F.explode("again").alias("anchor")))
                  .groupBy(*key).agg(F.collect_set("anchor").alias("chosen")), "suffix-marks")
    tagged = own.withColumn("tag", F.crc32(F.coalesce("text", F.lit(""))))
    texts = saved(tagged.join(marks, key).dropDuplicates(key), "suffix-texts")

    done = _pass(_rows(texts, width, None))
    passes = [done]
    for size in BLOCKS:
        open_ = done.where("size(open) > 0").select(*key, F.col("open").alias("chosen"))
        done = _pass(_rows(texts.drop("chosen").join(open_, key), width, size))
        passes.append(done)
    gone = (reduce(DataFrame.unionByName, passes).where("size(gone) > 0")
            .groupBy(*key).agg(F.flatten(F.collect_list("gone")).alias("gone")))
    rest = _without(texts.join(gone, key).select(*key, "text", "gone"), width)

    copy = (F.col("doc_id") > F.col("original")) & (F.col("n_bytes") >= width)
    nothing = F.lit("").cast("binary")
    return (signed.drop("anchors", "again").join(firsts, "same").join(rest, key, "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(nothing, 256)).otherwise(F.coalesce("rest_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, nothing).otherwise(F.col("rest")).alias("kept_bytes")))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document of a corpus folder occur earlier, and what is kept."""
    return without_repeated_bytes(Tables(spark, folder)["documents"]).drop("kept_bytes")
