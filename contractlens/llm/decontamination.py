"""Search for benchmark items in documents, allowing for edits.

An item counts as leaked where a stretch of the document is within an error
budget of it: one edit for every `edit_chars` characters. Cut into one piece more
than the budget allows edits, an item that is there leaves at least one piece
unharmed. One automaton finds the pieces of all items in a single pass over the
text; around each hit, Myers' bit-parallel algorithm measures the edit distance,
first of the piece with its neighbour, so that a phrase which many items share costs
little.

Items under `exact_chars` characters say little, so they must occur unchanged and as
whole words.

Both sides are compared in lower case with white space folded to single spaces;
positions refer to that form. The items are read in blocks, each searched for in
all documents.

Defined cases: null and empty texts hold no item, null and empty items occur nowhere;
of an item that occurs more than once in a document the closest occurrence is
reported, then the first; repeated rows are reported alike."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type


@dataclass
class ItemSearch:
    """Searches texts for a block of items, given as (id, text)."""

    items: list[tuple[int, str]]
    edit_chars: int = 20
    exact_chars: int = 40
    automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def budget(self, item: str) -> int:
        return len(item) // self.edit_chars if len(item) >= self.exact_chars else 0

    def _build(self) -> object:
        from ahocorasick import Automaton

        pieces: dict[str, list[tuple[int, int, int, int, int]]] = {}
        for i, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * k // n for k in range(n + 1)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                # Of pairs of pieces, too, one has fewer edits than pieces. An odd last one joins a pair.
                first = min(k // 2 * 2, max(0, n // 2 * 2 - 2))
                last = n if first + 3 >= n else first + 2
                pieces.setdefault(item[a:b], []).append((i, b, cuts[first], cuts[last], last - first - 1))
        found = Automaton()
        for piece, places in pieces.items():
            found.add_word(piece, places)
        found.make_automaton()
        return found

    def __call__(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, end) for each item found."""
        text = folded(text)
        if not text or not self.items:
            return []
        self.automaton = self.automaton or self._build()
        best: dict[int, tuple[int, int, int]] = {}
        seen: dict[int, int] = {}
        for end, places in self.automaton.iter(text):
            for i, offset, first, last, edits in places:
                start = end + 1 - offset
                if seen.get(i) == start or i in best and best[i][0] == 0:
                    continue
                item = self.items[i][1]
                k = self.budget(item)
                if len(item) < self.exact_chars:
                    if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                        best[i] = (0, start, end + 1)
                    continue
                around = text[max(0, start + first - edits) : max(0, start + last + edits)]
                if edits < k and min(distances(item[first:last], around), default=k) > edits:
                    continue
                seen[i] = start
                low = max(0, start - k)
                match = closest(item, text[low : start + len(item) + k], k)
                if match and (i not in best or (match[0], low + match[1]) < best[i][:2]):
                    best[i] = (match[0], low + match[1], low + match[2])
        return [(self.items[i][0], *match) for i, match in sorted(best.items())]


def folded(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distances(pattern: str, text: str) -> Iterator[int]:
    """For each end in `text`, the least edit distance of `pattern` to a stretch
    that ends there. Columns of the dynamic programme are kept as differences, one
    bit a pattern character, and advance by a few word operations."""
    ones, high = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    rises, falls, score = ones, 0, len(pattern)
    for c in text:
        equal = where.get(c, 0)
        level = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (ones & ~(level | rises)), rises & level
        score += bool(up & high) - bool(down & high)
        up, down = up << 1 & ones, down << 1 & ones
        equal |= falls
        rises, falls = down | (ones & ~(equal | up)), up & equal
        yield score


def closest(pattern: str, text: str, most: int) -> tuple[int, int, int] | None:
    """Distance, start and end of the closest stretch of `text`, if within `most`."""
    distance, end = min(((d, i + 1) for i, d in enumerate(distances(pattern, text))), default=(most + 1, 0))
    if distance > most:
        return None
    back = min((d, i + 1) for i, d in enumerate(distances(pattern[::-1], text[:end][::-1])))
    return distance, end - back[1], end


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items folded, in blocks of about `block_chars` characters."""
    block, held = [], 0
    for key, text in items.select(id_col, text_col).toLocalIterator():
        if text := folded(text):
            block.append((key, text))
            held += len(text)
        if held >= block_chars:
            yield block
            block, held = [], 0
    yield block


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edit_chars: int = 20,
    exact_chars: int = 40,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """One row per document and item found in it: the two ids, `distance` in edits,
    and the stretch as `start` and `end`."""
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_id_col}` {kinds[1]}, distance int, start long, end long"
    item_kind, found = to_arrow_type(items.schema[item_id_col].dataType), None
    for block in item_blocks(items, item_id_col, item_text_col, block_chars):
        search = docs.sparkSession.sparkContext.broadcast(ItemSearch(block, edit_chars, exact_chars))

        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *match) for i, text in enumerate(batch.column(1).to_pylist()) for match in search.value(text)]
                if rows:
                    at, *columns = zip(*rows)
                    arrays = [pa.array(c, k) for c, k in zip(columns, [item_kind, pa.int32(), pa.int64(), pa.int64()])]
                    yield pa.record_batch([batch.column(0).take(pa.array(at)), *arrays], [id_col, item_id_col, "distance", "start", "end"])

        part = docs.select(id_col, text_col).mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  edit_chars: int = 20, exact_chars: int = 40, block_chars: int = 4_000_000) -> DataFrame:
    """The documents, columns unchanged, that hold no item."""
    at = docs.columns.index(text_col)
    for block in item_blocks(items, item_id_col, item_text_col, block_chars):
        search = docs.sparkSession.sparkContext.broadcast(ItemSearch(block, edit_chars, exact_chars))

        def keep(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not search.value(text) for text in batch.column(at).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
