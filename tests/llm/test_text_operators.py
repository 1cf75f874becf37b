"""The operators on documents, against brute force on texts made up for the tests."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from contractlens.llm import decontamination, language, line_dedup, packing, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, doc string, fp string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with further columns whose names the operators use too."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, None, "x", "y") for i, (t, g) in enumerate(zip(texts, langs))], SCHEMA)


def prose(rnd, words, letters="abcdefgh"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(words))


def odd_texts(rnd):
    return [None, "", "  \n\t ", "!?", "one", "Zwei Wörter", "one", prose(rnd, 30_000), "É\u0301 \U0001F600 x\x00y"]


# Line runs


def repeated_by_hand(texts, least_words):
    """Lines to delete: those in a run that matches an earlier start line by line."""
    lines, starts, gone = [], defaultdict(list), defaultdict(set)
    for doc, text in enumerate(texts):
        lines += [(doc, i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")] + [(doc, None, None)]
    for i, (doc, _, line) in enumerate(lines):
        longest = 0
        for j in starts[line] if line else ():
            n = 0
            while lines[i + n][2] is not None and lines[i + n][2] == lines[j + n][2]:
                n += 1
            if sum(len(x[2].split(" ")) for x in lines[i : i + n]) >= least_words:
                longest = max(longest, n)
        gone[doc] |= {x[1] for x in lines[i : i + longest]}
        starts[line].append(i)
    return gone


@pytest.mark.parametrize("least_words", [1, 5, 12])
def test_line_runs_against_brute_force(spark, least_words):
    rnd = random.Random(least_words)
    pool = [prose(rnd, rnd.randint(1, 4)) for _ in range(12)]
    texts = ["\n".join(rnd.choices([*pool, ""], k=rnd.randint(1, 25))) for _ in range(40)] + ["\n".join(pool * 3), *odd_texts(rnd)]
    gone = repeated_by_hand(texts, least_words)
    result = line_dedup.without_repeated_runs(documents(spark, texts), least_words=least_words)
    assert result.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "deleted_lines"]
    rows = {r.doc_id: r for r in result.collect()}
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        kept = [x for i, x in enumerate((text or "").split("\n")) if i not in gone[doc] and x.strip(" ")]
        assert [x for x in (rows[doc].text or "").split("\n") if x.strip(" ")] == kept
        if not gone[doc]:
            assert rows[doc].text == text


def test_repeated_rows_are_one_document(spark):
    line = "a b c d e f g h"
    docs = documents(spark, [line, line, "other"])
    result = line_dedup.without_repeated_runs(docs.union(docs), least_words=5).collect()
    assert sorted((r.doc_id, r.text) for r in result) == [(0, line)] * 2 + [(1, "")] * 2 + [(2, "other")] * 2
    assert line_dedup.without_repeated_runs(docs.limit(0)).count() == 0


# SimHash


def test_links_within_radius_against_brute_force():
    rnd = random.Random(1)
    for radius in (0, 1, 2, 3, 5):
        prints = [rnd.getrandbits(64) for _ in range(60)]
        for _ in range(140):
            near = rnd.choice(prints)
            for bit in rnd.sample(range(64), rnd.randint(0, 4)):
                near ^= 1 << bit
            prints.append(near)
        groups = sorted(rnd.choices(range(3), k=len(prints)))
        top = list(range(len(prints)))
        for i in range(len(prints)):
            for j in range(i):
                if groups[i] == groups[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    a, b = top[i], top[j]
                    top = [min(a, b) if t in (a, b) else t for t in top]
        child, parent = simhash.links_within(np.array(groups), np.array(prints, np.uint64), radius)
        assert dict(zip(child.tolist(), parent.tolist())) == {i: t for i, t in enumerate(top) if t != i}


def test_near_duplicate_groups(spark):
    rnd = random.Random(2)
    base = [prose(rnd, 400) for _ in range(5)]
    texts = odd_texts(rnd) + base + [f"{t} end" for t in base] + [base[0].upper()] * 20
    prints = [simhash.fingerprint(None if t is None else t.encode(), 3) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, p in enumerate(prints) if (p ^ q).bit_count() <= 2) for q in prints]
    for block_rows in (2_048, 2):
        distinct = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in set(prints)], "fp long")
        links = {(r.a, r.b) for r in simhash.close_fingerprints(distinct, 2, block_rows).collect()}
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 40 for a, b in links)
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == dict(enumerate(zip(prints, least)))
    kept = simhash.keep_one_of_each_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least)) and "fp" in kept.columns


def test_large_buckets_are_split_without_loss(spark):
    """A chain of fingerprints, each one bit from the next, in blocks of four."""
    chain = [0]
    for bit in range(40):
        chain.append(chain[-1] ^ 1 << bit)
    prints = spark.createDataFrame([(p,) for p in chain], "fp long")
    links = simhash.close_fingerprints(prints, 2, block_rows=4)
    roots = {r.node: r.root for r in simhash.component_roots(links).collect()}
    assert roots == dict.fromkeys(chain, 0)


# Benchmark items


def test_distances_against_dynamic_programming():
    rnd = random.Random(3)
    for _ in range(60):
        pattern, text = ("".join(rnd.choices("abc", k=rnd.randint(1, 12))) for _ in range(2))
        column = list(range(len(pattern) + 1))
        for c, got in zip(text, decontamination.distances(pattern, text)):
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(column[i] + (p != c), column[i + 1] + 1, new[i] + 1))
            column = new
            assert got == column[-1]


def test_leaks_with_edits_are_found(spark):
    rnd = random.Random(4)
    items = [prose(rnd, 40) for _ in range(6)] + [None, "", "Ten chars."]
    edited = items[1][:50] + "#" + items[1][52:]
    texts = [f"Before.\n{items[0].upper()}  after", edited, prose(rnd, 300), items[2][:60], "often chars.", "so ten  chars. too", *odd_texts(rnd)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (100, 1_000_000):
        found = decontamination.leaked_items(documents(spark, texts), table, block_chars=block).collect()
        assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(0, 0, 0), (1, 1, 2), (5, 8, 0)}
        kept = decontamination.without_leaks(documents(spark, texts), table, block_chars=block)
        assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, *range(6, len(texts))]
    place = next(r for r in found if r.doc_id == 0)
    assert decontamination.folded(texts[0])[place.start : place.end] == items[0]
    assert decontamination.leaked_items(documents(spark, texts), table.limit(0)).count() == 0


def test_leaks_against_the_full_edit_distance():
    """Items that share phrases, with edits at made-up places."""
    rnd = random.Random(14)
    shared = prose(rnd, 12)
    items = [f"{prose(rnd, rnd.randint(4, 25))} {shared} {prose(rnd, rnd.randint(4, 25))}" for _ in range(25)]
    search = decontamination.ItemSearch(list(enumerate(items)))
    for _ in range(150):
        text = list(rnd.choice(items))
        for _ in range(rnd.randint(0, 20)):
            text[rnd.randrange(len(text))] = rnd.choice(["", "x", "yz", " q"])
        text = decontamination.folded(prose(rnd, 5) + " " + "".join(text) + " " + prose(rnd, 5))
        expected = {i: d for i, item in enumerate(items) if (d := min(decontamination.distances(item, text))) <= search.budget(item)}
        assert {i: d for i, d, _, _ in search(text)} == expected


# Packing


def test_packing_is_an_exact_cover(spark):
    from tokenizers import Tokenizer

    rnd = random.Random(5)
    texts = odd_texts(rnd) + ["it's <|endoftext|>. x.,", "a\tb\u00a0c d.", *(prose(rnd, rnd.randint(1, 900)) for _ in range(60))]
    rows = packing.pack_documents(documents(spark, texts), VOCABULARY, capacity=512).collect()
    tokenizer, sequences = Tokenizer.from_file(VOCABULARY), defaultdict(list)
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces, at = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start), 0
        for r in pieces:
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 512


def test_differencing_balances_and_raises_the_window_count():
    rnd = random.Random(6)
    sizes = [rnd.randint(1, 1_000) for _ in range(300)]
    sums = [sum(sizes[i] for i in held) for held in packing.differencing(sizes, 40)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 0.01 * sum(sums) / 40
    assert sorted(i for held in packing.pack([6, 6, 6], 10) for i in held) == [0, 1, 2]
    assert len(packing.pack([6, 6, 6], 10)) == 3 and packing.pack([], 10) == []


# Token counts


def test_token_counts_match_greedy_pieces(spark, tmp_path):
    import base64

    rnd = random.Random(7)
    pieces = {"".join(rnd.choices(" abc", k=rnd.randint(1, 6))).encode() for _ in range(80)} | {b" caf\xc3"}
    path = tmp_path / "pieces"
    path.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    texts = [*odd_texts(rnd), "café cafe", *(prose(rnd, 50, "abc") for _ in range(20))]

    def greedy(word):
        rest, n = b" " + word.encode(), 0
        while rest:
            rest = rest[max([1, *(len(p) for p in pieces if rest.startswith(p))]) :]
            n += 1
        return n

    rows = token_counts.count_tokens(documents(spark, texts), str(path)).collect()
    words = [(t or "").split() for t in texts]
    assert {r.doc_id: (r.words, r.tokens) for r in rows} == {i: (len(w), sum(map(greedy, w))) for i, w in enumerate(words)}


# Languages


def test_languages_on_held_out_texts(spark):
    rnd = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}
    pairs = [(prose(rnd, 60, of), lang) for lang, of in letters.items() for _ in range(40)]
    docs = documents(spark, *map(list, zip(*pairs)))
    filters = language.learn_filters(docs.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in language.identify(docs, filters).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, (_, lang) in enumerate(pairs))
    odd = documents(spark, odd_texts(rnd))
    assert [r.lang_pred for r in language.identify(odd, filters).orderBy("doc_id").collect()[:4]] == ["und"] * 4
    kept = language.keep_known_languages(odd.union(docs), filters)
    assert kept.columns == docs.columns and kept.where("lang is not null").count() == len(pairs)
    nothing = language.learn_filters(odd)
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_more_than_64_languages():
    masks = np.zeros((1 << 12, 2), np.uint64)
    gram = next(language.trigrams("q"))
    for h in language.HASHES:
        masks[language.entries(gram, h, len(masks)), 1] |= np.uint64(1 << 5)
    assert language.LanguageFilters([f"l{i:02}" for i in range(70)], masks).predict("q")[0] == "l69"


# Toxicity: the insults are made up


def test_misspelled_terms_match_within_one_edit():
    lexicon = toxicity.Lexicon({"grumbo": 2.0, "zap": 1.0, "vlix*": 3.0})
    rnd = random.Random(9)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row = row, [i] + [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(old[j - 1] + (x != y), old[j] + 1, row[j - 1] + 1)
        return row[-1]

    for _ in range(3_000):
        word = list("grumbo")
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(word) + 1)
            word[at : at + rnd.randint(0, 1)] = rnd.choices("grumboxy", k=rnd.randint(0, 1))
        word = "".join(word)
        expected = (2.0, True) if word == "grumbo" else (2.0, False) if edits(word, "grumbo") == 1 else None
        assert lexicon.match(word) == expected, word
    assert lexicon.match("vlixard") == (3.0, True) and lexicon.match("zip") is None and lexicon.match("zap") == (1.0, True)


def test_toxic_texts_score_higher_and_quotes_count_apart(spark):
    rnd = random.Random(10)
    insults = ["grumbo", "flarnix", "vlixen"]
    texts, marks = [], []
    for i in range(300):
        words, toxic = prose(rnd, 80).split(), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(insults))
        texts.append(" ".join(words))
        marks.append((i, int(toxic)))
    docs, labels = documents(spark, texts), spark.createDataFrame([*marks, (1, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id % 4 > 0"), labels.where("doc_id % 4 > 0"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in marks if i % 4 == 0)
    plain, quoted = (model.lexicon.signs(t) for t in ("you are a grumbo", 'they wrote "you are a grumbo" there'))
    assert plain[0] > 0 == plain[2] and quoted[0] == 0 < quoted[2]
    odd = toxicity.score_toxicity(documents(spark, odd_texts(rnd)), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlearned = toxicity.learn_toxicity(docs, labels.limit(0))
    assert all(math.isclose(r.score, 0, abs_tol=1e-6) for r in toxicity.score_toxicity(docs, unlearned).collect())


def test_lexicon_keeps_every_telling_term(spark):
    """3,000 made-up terms, each in four toxic texts and no other."""
    rnd = random.Random(11)
    terms = sorted({"".join(rnd.choices("qwxz", k=9)) for _ in range(3_100)})[:3_000]
    rows = [(" ".join(terms[i::100]), 1) for i in range(100)] * 4 + [(prose(rnd, 20), 0) for _ in range(900)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(terms) <= set(lexicon.terms)
