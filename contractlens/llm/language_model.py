"""How likely is a text, judged by an n-gram language model of the corpus?

The probability of a word mixes the maximum-likelihood estimates of all orders, given
the `order - 1` words before it, the one before, none, and an equal share for every
known word and one unknown. How much each counts depends on how often the words before
have been seen: contexts fall into buckets of frequency, each with its own weights.
The weights are learned by deleted interpolation: every document in turn is taken out
of the counts and predicted from the others, and expectation-maximisation finds the
mixture that does so best. All documents take part. Their words are summed up by
bucket and by the estimates' logarithms, rounded to an eighth of an octave, so the
fit itself is small.

Counting in three steps:

1. Texts are dealt out to blocks. A block lists its distinct n-grams with their counts,
   cut into ranges by hash.
2. A range adds up what all blocks sent and answers each with the totals.
3. The block looks its words up in them.

So each n-gram leaves a block once, however often it occurs, and a frequent one is one
row a block. The answers number blocks times ranges, as the pieces of any shuffle do;
`block_bytes` should grow with the executors' memory.

Defined cases: null and empty texts consist of their end; repeated rows are scored
alike and learned from each; without documents to learn from every probability is 1. A
word is known by a 64-bit hash, a longer n-gram by one of 56 bits: it costs a byte less
to send, and of a million million n-grams one in 70,000 shares its count with another."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored

END = b" "
WORD_BITS, GRAM_BITS = 64, 56
STEPS_PER_OCTAVE, LEVEL_BITS = 8, 10
NEVER = (1 << LEVEL_BITS) - 1


def to_planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all lowest bytes first, then the next, and so on. The high
    bytes are mostly zero, which shuffles then compress to nothing."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]


def gram_hashes(texts: list[bytes | None], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For UTF-8 texts, the number of tokens of each, and for each order the
    hashes of the n-grams that end at each token. Words before a text's first count as
    one that occurs nowhere else."""
    from xxhash import xxh3_64_intdigest

    numbers = defaultdict(count().__next__)
    tokens = [np.fromiter(map(numbers.__getitem__, [*(t or b"").lower().split(), END]), np.int64) for t in texts]
    sizes = np.array([len(t) for t in tokens], np.int64)
    word = np.array([xxh3_64_intdigest(w) for w in numbers], np.uint64)[np.concatenate(tokens)]
    first, found = np.cumsum(sizes) - sizes, [word]
    for _ in range(1, order):
        before = np.roll(found[-1], 1)
        before[first] = 1
        mixed = (before ^ before >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + word
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(mixed >> np.uint64(WORD_BITS - GRAM_BITS))
    return sizes, found


def _own_counts(number: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each token's n-gram, given by number, occurs in its own text."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, at, times = np.unique(text * (int(number.max()) + 1) + number, return_inverse=True, return_counts=True)
    return times[at]


def count_tokens_in_corpus(
    docs: DataFrame, learned: Column, *, id_col: str, text_col: str, order: int, block_bytes: int,
    then: Callable[[pa.Table], pa.Table] | None = None, then_schema: str = "",
) -> DataFrame:
    """One row per document: `id`, `learned`, and for each of its tokens and order `k`
    how often the n-gram occurs in all learned documents (`all_k`) and in this one
    (`own_k`); `tokens` and `words` are the corpus' tokens and distinct ones.

    `then` turns a block's rows into others right away, so that the counts, which take
    much more room than the texts, are never handed on."""
    text = F.col(text_col).cast("binary")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    ranges = 1 + blocks // 3  # A range then takes about as much memory as a block.
    word_edges, gram_edges = ((np.arange(1, ranges) * (2.0**bits / ranges)).astype(np.uint64) for bits in (WORD_BITS, GRAM_BITS))
    block = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(blocks)).alias("block")
    texts = docs.select(block, F.col(id_col).alias("id"), text.alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))

    def list_grams(table: pa.Table) -> pa.Table:
        sizes, grams = gram_hashes(table["text"].to_pylist(), order)
        seen, parts = np.repeat(table["learned"].to_numpy(), sizes), []
        for k, column in enumerate(grams):
            distinct, at = np.unique(column, return_inverse=True)
            times = np.bincount(at, weights=seen, minlength=len(distinct)).astype(np.int64)
            cuts = np.searchsorted(distinct, gram_edges if k else word_edges)
            gaps = [np.diff(part, prepend=np.uint64(0)) for part in np.split(distinct, cuts)]
            parts += zip(map(to_planes, gaps), map(to_planes, np.split(times, cuts)))
        places = [np.full(len(parts), table["block"][0].as_py()), *np.divmod(np.arange(len(parts)), ranges)]
        return pa.table([*map(pa.array, places), *map(pa.array, zip(*parts))], ["block", "order", "range", "grams", "times"])

    def add_up(table: pa.Table) -> pa.Table:
        grams = [from_planes(gaps).cumsum() for gaps in table["grams"].to_pylist()]
        times = np.concatenate([from_planes(part) for part in table["times"].to_pylist()])
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(at, weights=times, minlength=len(distinct)).astype(np.int64)
        answers = [to_planes(part) for part in np.split(totals[at], np.cumsum([len(g) for g in grams])[:-1])]
        whole = [pa.array(np.full(table.num_rows, n)) for n in (totals.sum(), (totals > 0).sum())]
        return pa.table([table["block"], table["order"], table["range"], pa.array(answers), *whole], ["block", "order", "range", "totals", "tokens", "words"])

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("order", "ascending"), ("range", "ascending")])
        sizes, grams = gram_hashes(table["text"].to_pylist(), order)
        totals, own = [], []
        for k, column in enumerate(grams):
            _, at = np.unique(column, return_inverse=True)
            part = answers["totals"].slice(k * ranges, ranges).to_pylist()
            totals.append(np.concatenate([from_planes(planes) for planes in part])[at])
            own.append(_own_counts(at, sizes))
        ends = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in totals + own]
        whole = [pa.array(np.full(table.num_rows, answers[c].slice(0, ranges).to_numpy().sum())) for c in ("tokens", "words")]
        found = pa.table([table["id"], table["learned"], *lists, *whole], ["id", "learned", *names, "tokens", "words"])
        return then(found) if then else found

    names = [f"{kind}_{k}" for kind in ("all", "own") for k in range(1, order + 1)]
    listed = texts.groupBy("block").applyInArrow(list_grams, "block long, order long, range long, grams binary, times binary")
    totals = listed.groupBy("order", "range").applyInArrow(add_up, "block long, order long, range long, totals binary, tokens long, words long")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, " + (then_schema or f"learned boolean, {''.join(f'{n} array<long>, ' for n in names)}tokens long, words long")
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(look_up, schema)


def estimates(batch: pa.RecordBatch, order: int, deleted: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each token of the batch the bucket of its context, and its estimates from the
    highest order down to the equal share. `deleted` leaves out the document's own
    words."""

    def counts(k: int) -> np.ndarray:
        found = batch.column(f"all_{k}").flatten().to_numpy().astype(float)
        return found - batch.column(f"own_{k}").flatten().to_numpy() if deleted else found

    sizes = batch.column("all_1").value_lengths().to_numpy()
    ends = np.cumsum(sizes) - 1
    single = counts(1)
    texts = single[ends]  # Every text ends once.
    tokens, words = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("tokens", "words"))
    if deleted:
        tokens = tokens - np.repeat(sizes, sizes)
    found, context = [single / np.maximum(tokens, 1), 1 / (words + 1)], tokens
    for k in range(2, order + 1):
        context = np.roll(counts(k - 1), 1)
        context[ends - sizes + 1] = texts
        found.insert(0, counts(k) / np.maximum(context, 1))
    return np.frexp(context)[1], np.array(found)


def estimated_texts(docs: DataFrame, learned: Column, *, id_col: str, text_col: str, order: int, block_bytes: int) -> DataFrame:
    """One row per document with all but the model's score, and `all_k` to work it out,
    in single precision: exact up to 16 million, then to seven digits, in half the room.
    `cells` and `times` sum up the learned documents of a block, each predicted from all
    others, in its first row."""
    names = [f"all_{k}" for k in range(1, order + 1)]

    def prepare(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        sizes, single = batch.column("all_1").value_lengths().to_numpy().astype(np.int64), batch.column("all_1").flatten().to_numpy()
        tokens, words = (batch.column(c).to_numpy() for c in ("tokens", "words"))
        first = np.cumsum(sizes) - sizes
        base = np.log10((single + 0.1) / np.repeat(tokens + 0.1 * (words + 1), sizes))
        known = np.add.reduceat((single > 0).astype(np.int64), first)
        cells = [[part.tolist()] + [[]] * (len(sizes) - 1) for part in _cells(batch.filter(batch.column("learned")), order)]
        columns = [batch.column("id"), batch.column("learned"), *map(pa.array, (sizes, known, tokens, words, np.add.reduceat(base, first)))]
        counts = [batch.column(n).cast(pa.list_(pa.float32()), safe=False) for n in names]
        return pa.table([*columns, *counts, *(pa.array(c, pa.list_(pa.int64())) for c in cells)],
                        ["id", "learned", "n_tokens", "n_known", "tokens", "words", "base_score", *names, "cells", "times"])

    schema = "learned boolean, n_tokens long, n_known long, tokens long, words long, base_score double, "
    schema += "".join(f"{n} array<float>, " for n in names) + "cells array<long>, times array<long>"
    return count_tokens_in_corpus(
        docs, learned, id_col=id_col, text_col=text_col, order=order, block_bytes=block_bytes, then=prepare, then_schema=schema
    )


def _parts(batches: Iterator[pa.RecordBatch], tokens: int = 300_000) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about `tokens` tokens, whatever the size of a batch."""
    for batch in batches:
        part = np.cumsum(batch.column("n_tokens").to_numpy()) // tokens
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        for first, end in zip(edges[:-1], edges[1:]):
            yield batch.slice(first, end - first)


def _cells(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens by bucket and rounded estimates, and how many fall together."""
    if not batch.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cell, found = estimates(batch, order, deleted=True)
    cell = cell.astype(np.int64)
    for estimate in found[:-1]:
        level = np.rint(-STEPS_PER_OCTAVE * np.log2(np.maximum(estimate, 1e-300)))
        cell = cell << LEVEL_BITS | np.minimum(level, NEVER).astype(np.int64)
    return np.unique(cell, return_counts=True)


def learn_weights(estimated: DataFrame, order: int, rounds: int = 100) -> np.ndarray:
    """The weights of the estimates, a row for each bucket, by expectation-maximisation
    over the learned documents, each predicted from all others."""
    pairs = estimated.select(F.explode(F.arrays_zip("cells", "times")).alias("pair"))
    cells = pairs.groupBy(F.col("pair.cells").alias("cell")).agg(F.sum("pair.times").alias("n")).collect()
    words = estimated.agg(F.max("words")).first()[0] or 0
    cell, n = (np.array([r[c] for r in cells], np.int64) for c in ("cell", "n"))
    found = []
    for _ in range(order):
        level, cell = cell & NEVER, cell >> LEVEL_BITS
        found.insert(0, np.where(level == NEVER, 0.0, 2.0 ** (-level / STEPS_PER_OCTAVE)))
    found = np.array([*found, np.full(len(cell), 1 / (words + 1))])
    weights = np.full((64, order + 1), np.nan)
    for bucket in np.unique(cell):
        mine, mix = found[:, cell == bucket], np.full(order + 1, 1 / (order + 1))
        for _ in range(rounds):
            shares = mix[:, None] * mine
            mix = (shares / shares.sum(axis=0)) @ n[cell == bucket] / n[cell == bucket].sum()
        weights[bucket] = mix
    known = np.flatnonzero(~np.isnan(weights[:, 0]))
    if not len(known):
        return np.tile([0.0] * order + [1.0], (64, 1))
    return weights[known[np.abs(np.arange(64)[:, None] - known).argmin(axis=1)]]


def score_texts(
    docs: DataFrame, learned: Column, *, id_col: str = "doc_id", text_col: str = "text", order: int = 2, block_bytes: int = 4_000_000
) -> DataFrame:
    """One row per document: its id, `learned`, `n_tokens` with the end, `n_known` of
    them seen in learned documents, `train_tokens` in all of those, `base_score`, the
    log10 probability by word counts with 0.1 added, and `score`, by the model. `learned`
    tells which documents are learned from."""
    estimated = estimated_texts(docs, learned, id_col=id_col, text_col=text_col, order=order, block_bytes=block_bytes)
    estimated = stored(estimated, compression="zstd")
    weights = docs.sparkSession.sparkContext.broadcast(learn_weights(estimated, order))
    told = ["learned", "n_tokens", "n_known", "tokens", "base_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sizes = part.column("n_tokens").to_numpy()
            bucket, found = estimates(part, order, deleted=False)
            likely = np.log10((weights.value[bucket].T * found).sum(axis=0))
            scores = np.add.reduceat(likely, np.cumsum(sizes) - sizes)
            yield pa.record_batch([part.column("id"), *map(part.column, told), pa.array(scores)],
                                  [id_col, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return estimated.drop("cells", "times").mapInArrow(score, schema)
