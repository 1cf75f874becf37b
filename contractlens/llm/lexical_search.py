"""Ranked search for whole texts: which documents fit an item's words best?

A document's score is the sum, over the item's terms, of the term's weight times how
much of the document it makes up:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    impact = weight * ((10^9 tf) div (1000 tf + 20 m)),  m = 50 + (50 n N) div L

with N documents of L terms in all, n terms in the document, df documents that hold
the term and tf occurrences in this one. Terms are runs of letters and digits, ASCII
ones in lower case, and of all other characters beyond ASCII.

Terms and documents span a grid whose cells hold these impacts. For each shard of
documents the grid is kept as a K2-treap: a quadtree without its empty parts, in which
each node knows the greatest impact below it. A search follows the rows of all the
item's terms down the tree together. The sum of their greatest impacts bounds every
score in a range of documents, so ranges are opened best first, and those that can't
reach the item's k-th best score stay closed. That score carries over from shard to
shard of a task.

Only terms that items ask for are laid out. The items are read in blocks, each
searched for in all documents.

Defined cases: null texts hold no terms; documents that share no term with an item, or
only terms of weight zero, are not ranked for it; equal scores go by the smaller id,
null ids last; repeated documents are ranked each on their own; items that share an id
are one item with the terms of all; items or documents without rows give no result."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from contractlens.llm.storage import stored

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
AS_TERMS = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in turn."""
    return (text or b"").translate(AS_TERMS).split()


def _from(ranges: tuple[np.ndarray, ...], least: int) -> tuple[np.ndarray, ...]:
    kept = ranges[1] >= least
    return ranges if kept.all() else tuple(part[kept] for part in ranges)


@dataclass
class Treap:
    """`levels` holds, from the root down, for each node its greatest impact, a bit for
    each quarter that is not empty, and the first of their nodes a level below."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    row_shift: int

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int) -> Treap:
        """`rows` spread over the height of the grid, so that with fewer rows than
        columns a node soon holds a single row."""
        row_bits, column_bits = (max(1, int(n - 1).bit_length()) for n in (n_rows, n_columns))
        height = max(row_bits, column_bits)
        code, spread = np.zeros(len(rows), np.int64), rows << (height - row_bits)
        for bit in range(height):
            code |= (spread >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, most = code[order], impacts[order]
        levels = [(most, np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64))]
        while len(levels) <= height:
            parent = code >> 2
            first = np.flatnonzero(np.diff(parent, prepend=-1))
            quarters = np.bitwise_or.reduceat(1 << (code & 3), first).astype(np.uint8)
            code, most = parent[first], np.maximum.reduceat(most, first)
            levels.append((most, quarters, first))
        return cls(levels[::-1], height - row_bits)

    def best(self, rows: np.ndarray, k: int, least: int, opened: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums of impacts over `rows`, among them the k greatest above zero
        and from `least` on, and all that tie with the last."""
        rows, height = rows << self.row_shift, len(self.levels) - 1
        # Each level waits with its ranges of columns, their bounds and a node for each row.
        waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(rows)), np.int64))] * (height + 1)
        waiting[0] = np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max), np.zeros((1, len(rows)), np.int64)
        while any(len(w[0]) for w in waiting[:-1]):
            level = max(range(height), key=lambda i: int(waiting[i][1].max(initial=-1)))
            at, bounds, nodes = waiting[level]
            first = np.argsort(-bounds, kind="stable")
            now, rest = first[:opened], first[opened:]
            waiting[level] = at[rest], bounds[rest], nodes[rest]
            children = [self._children(level, at[now], nodes[now], rows >> (height - 1 - level) & 1, half) for half in (0, 1)]
            opened_up = tuple(np.concatenate([old, *new]) for old, *new in zip(waiting[level + 1], *children))
            waiting[level + 1] = _from(opened_up, least)
            if level + 1 == height and len(sums := waiting[height][1]) >= k and (reached := int(np.partition(sums, -k)[-k])) > least:
                least = reached
                waiting = [_from(w, least) for w in waiting]
        return waiting[-1][0], waiting[-1][1]

    def _children(self, level: int, at: np.ndarray, nodes: np.ndarray, lower: np.ndarray, half: int) -> tuple[np.ndarray, ...]:
        """One half of the ranges: the rows' nodes there and the sum of their impacts."""
        _, quarters, first = self.levels[level]
        quarter = 2 * lower + half
        held = quarters[nodes]
        there = (nodes >= 0) & (held >> quarter & 1 > 0)
        below = np.where(there, first[nodes] + np.bitwise_count(held & ((1 << quarter) - 1)), -1)
        bounds = np.where(there, self.levels[level + 1][0][below], 0).sum(axis=1)
        some = bounds > 0
        return 2 * at[some] + half, bounds[some], below[some]


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their distinct terms, in blocks of about `block_terms` terms."""
    texts = items.groupBy(F.col(id_col).alias("id")).agg(F.concat_ws(" ", F.collect_list(text_col)).cast("binary").alias("text"))
    block, held = [], 0
    for row in texts.toLocalIterator():
        if found := sorted(set(terms(bytes(row["text"])))):
            block.append((row["id"], found))
            held += len(found)
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 50,
    block_terms: int = 200_000,
) -> DataFrame:
    """The k best documents of each item: `item_id_col`, `rank` from 1, `id_col` and
    `score`."""
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    schema, item_type = f"item {kinds[1]}, doc {kinds[0]}, score long", items.schema[item_id_col].dataType
    found = docs.sparkSession.createDataFrame([], schema)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    for block in item_blocks(items, item_id_col, item_text_col, block_terms):
        found = found.unionByName(_rank_block(texts, block, item_type, k, schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score")


def _rank_block(docs: DataFrame, items: list[tuple[object, list[bytes]]], item_type: DataType, k: int, schema: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    numbers = {t: i for i, t in enumerate(sorted({t for _, held in items for t in held}))}
    asked = context.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rows, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                held = [n for n in map(asked.value.get, words) if n is not None]
                held, often = np.unique(np.array(held, np.int32), return_counts=True)
                sizes.append(len(words))
                rows.append(held)
                times.append(often.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part))) for part in (rows, times)] if rows else []
            if rows:
                yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "times"])

    kind = docs.schema["doc"].dataType.simpleString()
    counted = stored(docs.mapInArrow(count, f"doc {kind}, n long, terms array<int>, times array<int>").where("n > 0"))
    total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1)))
    # Rows of like weight lie side by side, so that a node's greatest impact fits all of them.
    row = np.empty(len(weights), np.int64)
    row[np.argsort(weights, kind="stable")] = np.arange(len(weights))
    searched = [(item, row[[numbers[t] for t in held if weights[numbers[t]] > 0]]) for item, held in items]
    shared = context.broadcast((total, weights, row, searched))

    item_kind = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (n_docs, n_terms), weights, row, searched = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searched)
        ids = []
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc")))
            first = sum(map(len, ids))
            ids.append(batch.column("doc"))
            held, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
            norm = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_terms
            impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc]))
            some = impacts > 0
            if not some.any():
                continue
            treap = Treap.build(row[held[some]], doc[some], impacts[some], len(weights), batch.num_rows)
            for i, (_, rows) in enumerate(searched):
                if len(rows):
                    at, scores = best[i]
                    new, more = treap.best(rows, k, int(scores.min()) if len(scores) >= k else 1)
                    best[i] = _first(np.append(at, new + first), np.append(scores, more), k, ids)
        ids = pa.chunked_array(ids) if ids else None
        for (item, _), (at, scores) in zip(searched, best):
            if len(at):
                docs = ids.take(pa.array(at)).combine_chunks()
                yield pa.record_batch([pa.array([item] * len(at), item_kind), docs, pa.array(scores)], ["item", "doc", "score"])

    return counted.mapInArrow(search, schema)


def _first(at: np.ndarray, scores: np.ndarray, k: int, ids: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The k best by score, then by document id."""
    if len(at) > k:
        table = pa.table([pa.array(scores), pa.chunked_array(ids).take(pa.array(at))], ["score", "doc"])
        kept = pc.sort_indices(table, [("score", "descending"), ("doc", "ascending")])[:k].to_numpy()
        at, scores = at[kept], scores[kept]
    return at, scores
