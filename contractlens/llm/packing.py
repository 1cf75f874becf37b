"""Packing of tokenised documents into training sequences.

Each document is tokenised once and cut where a sequence is full; the full pieces
are sequences of their own. The rests are packed by multiway differencing
(Karmarkar and Karp): every rest starts as a partition of its own with one filled
window, and the two partitions with the largest imbalance are merged, fullest
window on emptiest, until one partition is left. Its windows are nearly equal. If
the fullest exceeds the capacity, the rests are dealt out again over one window
more.

Rests are packed in groups that fill `group_windows` windows, so a task holds one
group at a time and at most one window a group is lost to padding.

Defined cases: a null text is an empty document of its end token; equal rests are
packed in the order of their ids; repeated rows are packed each on their own."""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from contractlens.llm.storage import stored

LATIN_END = "\u0130"  # The first letter that becomes two characters in lower case.


class TokenIds(dict):
    """The ids of a stretch without blanks or line breaks, as little-endian 32-bit
    integers, each stretch tokenised once. Emptied when `most` are held."""

    def __init__(self, tokenizer: object, most: int = 1_000_000) -> None:
        self.tokenizer, self.most = tokenizer, most
        self.letters = self._latin_letters()

    def _latin_letters(self) -> dict[int, str]:
        """What the tokenizer's model gets for each Latin letter, if letters that stand
        together reach it as one piece, each unchanged by its neighbours. Most of the
        time goes into finding that out again for each word."""

        def pieces(text: str) -> list[str]:
            normalizer = self.tokenizer.normalizer
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        if not self.tokenizer.pre_tokenizer:
            return {}
        found = {ord(c): "".join(pieces(c)) for c in map(chr, range(ord(LATIN_END))) if c.isalpha()}
        return found if pieces("".join(map(chr, found))) == ["".join(found.values())] else {}

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(".,")
        if body != word and body[-1:].isalpha() and body[-1:].isascii():
            ids = self[body] + self[word[len(body) :]]  # a run of marks is split off in any case
        elif self.letters and word.isalpha() and max(word) < LATIN_END:
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids if word else []).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Tokens never span white space, so blanks and line breaks may part the text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENS: dict[str, TokenIds] = {}


def token_ids(vocabulary: str) -> TokenIds:
    """The tokenizer described by a JSON text, made once a process."""
    if vocabulary not in _TOKENS:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENS.clear()
        _TOKENS[vocabulary] = TokenIds(Tokenizer.from_str(vocabulary))
    return _TOKENS[vocabulary]


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """The positions of `sizes` dealt out over `windows` windows of near-equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(0, [])] * (windows - 1) + [(size, [i])]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heap[0]
        merged = sorted(((x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b))), key=lambda w: w[0])
        least = merged[0][0]
        if least:
            merged = [(size - least, held) for size, held in merged]
        heapq.heapreplace(heap, (merged[0][0] - merged[-1][0], order, merged))
    return [held for _, held in heap[0][2]] if heap else []


def bundles(sizes: list[int], least: int) -> list[list[int]]:
    """The positions of `sizes`, those under `least` tied together until they reach it.
    This bounds what a group of tiny rests takes to pack."""
    found: list[list[int]] = []
    tied, held = [], 0
    for i, size in enumerate(sizes):
        if size >= least:
            found.append([i])
            continue
        tied.append(i)
        held += size
        if held >= least:
            found.append(tied)
            tied, held = [], 0
    return found + [tied] if tied else found


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most `capacity`, as few as differencing can fill."""
    tied = bundles(sizes, capacity // 64)
    totals, windows = [sum(sizes[i] for i in held) for held in tied], -(-sum(sizes) // capacity)
    while True:
        dealt = differencing(totals, windows)
        if all(sum(totals[i] for i in held) <= capacity for held in dealt):
            return [[i for j in held for i in tied[j]] for held in dealt if held]
        windows += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = 4_096,
    group_windows: int = 128,
) -> DataFrame:
    """One row per piece: the document's id, `start` and `length` in its ids,
    `ids_crc32` of the piece's ids, `doc_tokens` in all, `sequence_id`, and `offset`
    in that sequence. `tokenizer_file` is read here, on the driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    longs = ", ".join(f"{n} long" for n in names)
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = token_ids(vocabulary.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = tokens.of(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((i, start, len(piece) // 4, zlib.crc32(piece), total))
            if rows:
                at, *columns = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], [id_col, *names])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for table in _groups(batches, capacity * group_windows):
            sizes = table.column("length").to_pylist()
            order, sequences, offsets = [], [], []
            for held in pack(sizes, capacity):
                offset = 0
                for i in held:
                    order.append(i)
                    sequences.append(sequence)
                    offsets.append(offset)
                    offset += sizes[i]
                sequence += 1
            columns = [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            for part in table.take(pa.array(order)).combine_chunks().to_batches():
                yield pa.record_batch([*part.columns, *columns], [*table.column_names, "sequence_id", "offset"])

    pieces = stored(docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, {longs}"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full, rests = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    # Sorted, so that a task that is run again deals the same sequences.
    dealt = rests.repartition(parts, id_col, "ids_crc32").sortWithinPartitions(id_col, *names)
    packed = dealt.mapInArrow(deal, f"`{id_col}` {kind}, {longs}, sequence_id long, offset long")
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows in turn, in groups whose lengths add up to `most` at most."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        first = 0
        for i, length in enumerate(batch.column("length").to_pylist()):
            if total + length > most:
                yield pa.Table.from_batches([*held, batch.slice(first, i - first)])
                held, first, total = [], i, 0
            total += length
        held.append(batch.slice(first))
    if total:
        yield pa.Table.from_batches(held)
