"""Near-duplicate documents by SimHash fingerprints compared bit-sliced.

A document's 64-bit fingerprint has a bit set if more than half of its word
shingles' hashes have it. Documents are linked if their fingerprints differ in
at most `radius` bits, and a chain of links is one group.

Only distinct fingerprints are compared, so exact copies cost nothing. Two
within the radius agree on two of `radius + 2` bit blocks; fingerprints that
share such a pair of blocks form a bucket. Buckets over `block_rows` are cut into
blocks and each pair of blocks is one unit of work, so no bucket lands in one
task whole. Inside a unit the fingerprints lie as bit planes: one machine word
holds one bit of 64 fingerprints. Distances grow plane by plane in carry-save
counters for 64 comparisons at once, and words in which every comparison has
passed the radius are abandoned. A unit returns a spanning forest of its links,
not every pair.

Defined cases: null, empty and blank texts have fingerprint zero and are linked
like any other; texts shorter than a shingle count as one shingle; repeated rows
share their group; an empty table gives an empty result."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.components import component_roots
from contractlens.llm.storage import stored

HASH_SEED = 42
SLICE_SHINGLES = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text, ASCII letters in lower case."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    ends = ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE_SHINGLES):
        spans = zip(starts[at : at + SLICE_SHINGLES], ends[at : at + SLICE_SHINGLES])
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Each document's id and its fingerprint as a signed long (`fp`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, fp long")


def links_within(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of the same group whose fingerprints differ in at most
    `radius` bits, thinned to one link per row at most: from the row to the first
    row of its linked set. `groups` is sorted."""
    n = len(prints)
    words = (n + 63) // 64 + 2
    packed = np.zeros((64, words * 8), np.uint8)
    for bit in range(64):
        plane = np.packbits((prints >> np.uint64(bit)) & np.uint64(1) == 1, bitorder="little")
        packed[bit, : len(plane)] = plane
    planes = packed.view(np.uint64)
    last = np.searchsorted(groups, groups, side="right")
    top = np.arange(n)
    width = max(1, int(radius).bit_length())
    for lag in range(1, int((last - np.arange(n)).max(initial=1))):
        together = np.zeros(words * 8, np.uint8)
        mask = np.packbits(np.arange(n) + lag < last, bitorder="little")
        together[: len(mask)] = mask
        live = together.view(np.uint64)
        at = np.flatnonzero(live)
        live, skip, shift = live[at], lag // 64, np.uint64(lag % 64)
        # The counters start so high that they overflow just beyond the radius.
        counters = [np.full(len(at), np.uint64(0xFFFFFFFFFFFFFFFF) if (2**width - 1 - radius) >> j & 1 else np.uint64(0)) for j in range(width)]
        for bit in range(64):
            other = planes[bit][np.minimum(at + skip, words - 1)]
            if shift:
                other = (other >> shift) | (planes[bit][np.minimum(at + skip + 1, words - 1)] << (np.uint64(64) - shift))
            carry = planes[bit][at] ^ other
            for j, counter in enumerate(counters):
                counters[j], carry = counter ^ carry, counter & carry
            live = live & ~carry
            if bit % 8 == 7:
                rest = np.flatnonzero(live)
                if not len(rest):
                    break
                if len(rest) < len(at):
                    at, live, counters = at[rest], live[rest], [c[rest] for c in counters]
        else:
            word, place = np.nonzero(np.unpackbits(live.view(np.uint8), bitorder="little").reshape(-1, 64))
            left = at[word] * 64 + place
            left = left[top[left] != top[left + lag]]
            for a, b in zip(left.tolist(), (left + lag).tolist()):
                a, b = _top(top, a), _top(top, b)
                top[max(a, b)] = min(a, b)
            if len(left):
                while not np.array_equal(up := top[top], top):
                    top = up
    linked = np.flatnonzero(top != np.arange(n))
    return linked, top[linked]


def _top(top: np.ndarray, i: int) -> int:
    while top[i] != i:
        i = int(top[i])
    return i


def close_fingerprints(prints: DataFrame, radius: int = 2, block_rows: int = 2_048) -> DataFrame:
    """Links (`a`, `b`) that join all distinct fingerprints `fp` within `radius`
    bits of each other, directly or through others."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.t", "k.key")
    buckets = keyed.groupBy("t", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / block_rows).cast("int")
    units = (
        keyed.join(buckets, ["t", "key"])
        .withColumn("parts", parts)
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
            F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))))
        .select("t", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )
    unit = ["t", "key", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, fps in _whole_units(batches):
            child, parent = links_within(groups, fps.view(np.uint64), radius)
            if len(child):
                yield pa.record_batch([pa.array(fps[child]), pa.array(fps[parent])], ["a", "b"])

    dealt = units.repartition(*unit).sortWithinPartitions(*unit)
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows in runs that end where a unit ends: unit numbers and fingerprints."""
    held = np.zeros((0, 5), np.int64)
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        held = np.concatenate([held, rows])
        new = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(axis=1))
        if len(new):
            yield _numbered(held[: new[-1] + 1])
            held = held[new[-1] + 1 :]
    if len(held):
        yield _numbered(held)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = (rows[1:, :4] != rows[:-1, :4]).any(axis=1)
    return np.concatenate(([0], np.cumsum(steps))), np.ascontiguousarray(rows[:, 4])


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: its id, its fingerprint in hexadecimal and
    `component_id`, the least id among the documents it is linked to, directly or
    through others, itself included."""
    prints = stored(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    distinct = stored(prints.groupBy("fp").agg(F.min(id_col).alias("least")))
    roots = component_roots(close_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("fp", "component_id"))
    return prints.join(groups, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The documents, columns unchanged, that have the least id of their group.
    Rows that repeat that id stay together; rows without an id stay only if no row
    of their group has one."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, radius=radius)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept"))
    return docs.join(kept, docs[id_col].eqNullSafe(F.col("_kept")), "left_semi")
