"""Token counts by greedy longest match, without making the tokens.

A word, with a space before it, is cut from the left into the longest pieces of the
vocabulary. One automaton does this in time linear in the word: a trie of the
pieces in which every node knows how many pieces are complete when no child fits
(`pops`) and the node that stands for the rest (`fail`). Only counts are added up.

Defined cases: null, empty and blank texts have no tokens; a byte that the
vocabulary lacks counts as a piece; repeated rows get equal counts."""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


class LongestMatchCounter(dict):
    """Maps a word to its number of pieces; keeps up to `most` words."""

    def __init__(self, pieces: Iterable[bytes], most: int = 1_000_000) -> None:
        self.most = most
        self.children: list[dict[int, int]] = [{}]
        complete = {0}
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for b in piece:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                node = self.children[node][b]
            complete.add(node)
        self.fail, self.pops = [0] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for b, node in self.children[parent].items():
                queue.append(node)
                if node in complete:
                    self.pops[node] = 1
                else:
                    rest, popped = self.fail[parent], self.pops[parent]
                    while b not in self.children[rest]:
                        popped += self.pops[rest]
                        rest = self.fail[rest]
                    self.fail[node], self.pops[node] = self.children[rest][b], popped

    def __reduce__(self) -> tuple:
        return _restored, (self.children, self.fail, self.pops, self.most)

    def __missing__(self, word: str) -> int:
        node = count = 0
        for b in b" " + word.encode("utf-8", "surrogatepass"):
            while b not in self.children[node]:
                count += self.pops[node]
                node = self.fail[node]
            node = self.children[node][b]
        while node:
            count += self.pops[node]
            node = self.fail[node]
        if len(self) >= self.most:
            self.clear()
        self[word] = count
        return count


def _restored(children: list, fail: list, pops: list, most: int) -> LongestMatchCounter:
    counter = LongestMatchCounter.__new__(LongestMatchCounter)
    counter.children, counter.fail, counter.pops, counter.most = children, fail, pops, most
    return counter


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: a line for each, in base 64, then its rank."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def count_tokens(docs: DataFrame, vocabulary_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `words` and `tokens`. The file is read here, on
    the driver."""
    counter = docs.sparkSession.sparkContext.broadcast(LongestMatchCounter(read_pieces(vocabulary_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = counter.value.__getitem__
        for batch in batches:
            split = [(text or "").split() for text in batch.column(1).to_pylist()]
            counts = [pa.array(map(len, split), pa.int64()), pa.array((sum(map(of, words)) for words in split), pa.int64())]
            yield pa.record_batch([batch.column(0), *counts], [id_col, "words", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, words long, tokens long")
