"""Removal of repeated runs of lines across a corpus.

The corpus is read as sequences of line ids. A run of lines that occurred before
- in an earlier document, or further up in the same one - is deleted if it holds
at least `least_words` words; its first copy stays.

Repeated runs are found as in a suffix array. Prefix doubling sorts all suffixes
by their first 1, 2, 4, ... lines: the rank for twice the depth comes from
sorting pairs of ranks, one distributed sort a round. Suffixes that agree on
their first `k` lines form a longest-common-prefix interval, named by two ranks
that overlap to cover the `k` lines. Of every interval only the first suffix
keeps those lines.

A repeated run is covered by the shortest stretches inside it that reach
`least_words`, read from each of its lines onwards and back from each. These are
repeated too, so deleting their later copies deletes exactly the later copies of
all maximal runs of that length. Such a stretch has at most `least_words` lines,
so the rounds don't grow with the documents. Lines that occur once anywhere end
a run; they and stretches that stay too short are dropped before the first sort.

Defined cases: null and empty texts stay as they are; blank lines neither join
nor part runs, and go with a deleted line before them; documents come in the
order of their ids, rows with the same id and text count as one document and are
treated alike; a document of deleted lines only gets an empty text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from contractlens.llm.storage import stored

DOC = ["doc", "version"]


def _version(text_col: str) -> Column:
    return F.xxhash64(text_col)


def corpus_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that hold words: document, its text's hash, line number, two
    hashes of the line and its number of words."""
    line = F.trim(F.col("line"))
    return (
        docs.select(F.col(id_col).alias("doc"), _version(text_col).alias("version"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
        .where(F.length(line) > 0)
        .select(*DOC, "pos", F.xxhash64(line).alias("h1"), F.hash(line).alias("h2"), F.size(F.split(line, " ")).alias("words"))
    )


def repeated_stretches(lines: DataFrame, least_words: int) -> DataFrame:
    """Lines of stretches that could hold a repeated run: every line occurs twice
    or more in the corpus, and the stretch has `least_words` words. `at` numbers a
    document's lines without a gap inside a stretch, `id` orders the lines."""
    repeats = lines.groupBy("h1", "h2").count().where("count > 1").drop("count")
    ids = stored(repeats.orderBy("h1", "h2").withColumn("id", F.monotonically_increasing_id()))
    in_doc = Window.partitionBy(*DOC).orderBy("pos")
    numbered = lines.withColumn("at", F.dense_rank().over(in_doc)).join(ids, ["h1", "h2"])
    stretch = Window.partitionBy(*DOC, "stretch")
    return (
        numbered.withColumn("stretch", F.col("at") - F.dense_rank().over(Window.partitionBy(*DOC).orderBy("at")))
        .select(*DOC, "stretch", "at", "pos", "words", "id")
        .distinct()
        .withColumn("total", F.sum("words").over(stretch))
        .where(F.col("total") >= least_words)
        .drop("total")
    )


def prefix_ranks(suffixes: DataFrame, levels: int) -> DataFrame:
    """Adds `r0`, `r1`, ...: a suffix's rank by its first 1, 2, 4, ... lines. Equal
    prefixes have equal ranks, and ranks order as the prefixes do. Null where the
    stretch ends before."""
    order = Window.partitionBy(*DOC, "stretch").orderBy("at")
    ranked = stored(suffixes.withColumnRenamed("id", "r0"))
    for level in range(1, levels):
        half, rank = f"r{level - 1}", f"r{level}"
        pairs = ranked.withColumn("next", F.lead(half, 2 ** (level - 1)).over(order))
        distinct = pairs.where("next is not null").select(half, "next").distinct()
        names = stored(distinct.orderBy(half, "next").withColumn(rank, F.monotonically_increasing_id()))
        ranked = stored(pairs.join(names, [half, "next"], "left").drop("next"))
    return ranked


def later_copies(ranked: DataFrame, levels: int, least_words: int) -> DataFrame:
    """Stretches of at least `least_words` words that occurred before: document and
    the first and last line number (`pos`) of each."""
    stretch = Window.partitionBy(*DOC, "stretch")
    upto, onwards = stretch.orderBy("at"), stretch.orderBy(F.desc("at"))
    rows = ranked.withColumn("before", F.sum("words").over(upto) - F.col("words")).withColumn(
        "after", F.sum("words").over(onwards) - F.col("words")
    )
    for level in range(levels):
        rows = rows.withColumn(f"e{level}", F.lag(f"r{level}", 2**level - 1).over(upto))
    found = []
    for along, near, far in (("before", "r", "e"), ("after", "e", "r")):
        frame = stretch.orderBy(along).rangeBetween(0, least_words - 1)
        reached = rows.select(
            *DOC,
            F.col("at").alias("here"), F.col("pos").alias("here_pos"),
            F.last("at").over(frame).alias("there"), F.last("pos").over(frame).alias("there_pos"),
            F.count("*").over(frame).alias("lines"), F.sum("words").over(frame).alias("held"),
            F.array(*[F.col(f"{near}{k}") for k in range(levels)]).alias("near"),
            F.last(F.array(*[F.col(f"{far}{k}") for k in range(levels)])).over(frame).alias("far"),
        ).where(F.col("held") >= least_words)
        level = (F.length(F.bin("lines"))).cast("int")
        ends = [F.element_at("near", level), F.element_at("far", level)]
        a, b = ends if along == "before" else ends[::-1]
        found.append(
            reached.select(
                *DOC, "lines", a.alias("a"), b.alias("b"),
                F.least("here", "there").alias("at"), F.least("here_pos", "there_pos").alias("first"), F.greatest("here_pos", "there_pos").alias("last"),
            )
        )
    windows = stored(found[0].unionByName(found[1]).distinct())
    place = F.struct(*DOC, "at")
    intervals = stored(
        windows.groupBy("lines", "a", "b").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    return windows.join(intervals, ["lines", "a", "b"]).where(place != F.col("origin")).select(*DOC, "first", "last")


def without_repeated_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """The documents with the later copies of repeated line runs cut from their
    text, all columns kept, and `deleted_lines`, the number of lines cut (in place of
    any column of that name)."""
    docs, levels = docs.drop("deleted_lines"), max(1, int(least_words).bit_length())
    lines = stored(corpus_lines(docs, id_col=id_col, text_col=text_col))
    ranked = prefix_ranks(repeated_stretches(lines, least_words), levels)
    spans = later_copies(ranked, levels, least_words)
    cuts = spans.distinct().groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_cuts"))
    cuts = stored(cuts.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "_cuts"))
    same = docs[id_col].eqNullSafe(F.col("_doc")) & (_version(text_col) == F.col("_version"))
    names, at = docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, deleted = [], []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                text, n = _without_lines(text, spans) if spans else (text, 0)
                texts.append(text)
                deleted.append(n)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(deleted, pa.int32())], [*names, "deleted_lines"])

    schema = StructType([*docs.schema.fields, StructField("deleted_lines", IntegerType())])
    # Merged at any size: whether the cuts are few enough to broadcast must not decide the plan.
    return docs.join(cuts.hint("merge"), same, "left").drop("_doc", "_version").mapInArrow(cut, schema)


def _without_lines(text: str, spans: list[dict]) -> tuple[str, int]:
    """Cuts the lines of the spans, and blank lines right after them."""
    lines, kept, at, n = text.split("\n"), [], 0, 0
    for span in spans:
        if span["last"] < at:
            continue
        first = max(at, span["first"])
        kept += lines[at:first]
        at = span["last"] + 1
        n += at - first
        while at < len(lines) and not lines[at].strip(" "):
            at += 1
    return "\n".join(kept + lines[at:]), n
