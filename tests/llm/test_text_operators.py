"""Text operators against plain Python, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from itertools import product

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from freshet.llm import (bit_filter, bpe, conversations, decontamination, html_text, jaccard_join, language_id, language_model, line_dedup, quality_rules,
                         simhash, spelling)
from freshet.llm.components import connected_components
from freshet.llm.personal_data import listed, personal_data
from freshet.llm.url_rules import apply_rules

DOCS = "doc_id long, text string"
LONG = " ".join(f"w{k % 977}" for k in range(30_000))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(mixer, n, first="abcdefgh"):
    return " ".join("".join(mixer.choice(first) for _ in range(mixer.randint(2, 7))) for _ in range(n))


# --- near copies


def python_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    mixer = random.Random(3)
    texts = [None, "", " \t", "one", "one two", "a b c", "A b\u00a0c \u00c9", LONG]
    for _ in range(12):
        text = sentence(mixer, 150).split()
        texts.append(" ".join(text))
        for _ in range(4):
            text[mixer.randrange(150)] = "changed"
            texts.append(" ".join(text))
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, "one"), (None, "one")]
    got = simhash.simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = [(d, python_fingerprint(t)) for d, t in rows]
    assert sorted(((r[0] is None, r[0] or 0, r[1] & (2**64 - 1)) for r in got)) == sorted((d is None, d or 0, p) for d, p in prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(d for (d, _), h in zip(prints, group) if h == g and d is not None) for g in set(group)}
    assert {(d, first[g]) for (d, _), g in zip(prints, group)} == {(r[0], r[2]) for r in got}
    assert simhash.simhash_groups(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("agreed", [4, 16])
def test_trie_walk_finds_every_close_pair(agreed):
    mixer = random.Random(agreed)
    keys = set()
    for _ in range(30):
        key = mixer.getrandbits(64)
        for _ in range(12):
            keys.add(key)
            key ^= 1 << mixer.randrange(64)
    keys = sorted(keys)
    group = list(range(len(keys)))
    for a in range(len(keys)):
        for b in range(a):
            if keys[a] >> (64 - agreed) == keys[b] >> (64 - agreed) and (keys[a] ^ keys[b]).bit_count() <= 3:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert simhash.trie_groups(np.array(keys, np.uint64), agreed, 3).tolist() == group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 199), (200, 199)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 200: 199}


# --- tokens


def test_tokens_equal_the_public_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    mixer = random.Random(5)
    signs = [*" \t\n\x0b\x85\xa0abcaaa'srtve12٣½ée\u0301ΣσςİIßǅ한ไ漢😀!?.,$#\x00", "'re", "<|endoftext|>", "the ", "aaaaaaa"]
    texts = [None, "", " ", "a" * 500, LONG] + ["".join(mixer.choices(signs, k=mixer.randint(1, 40))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    vocabulary = bpe.Vocabulary(tokenizer_file)
    lexicon = bpe.compile_lexicon(vocabulary, bpe.frequent_words(docs, most=300) + ["<|endoftext|>!"])
    coded = docs.select("doc_id", bpe.encode("text", vocabulary, lexicon).alias("ids"))
    library = Tokenizer.from_file(tokenizer_file)
    for doc, ids, text in coded.withColumn("text", bpe.decode("ids", vocabulary)).collect():
        want = library.encode(texts[doc] or "", add_special_tokens=False).ids
        assert ids == want and text == library.decode(want, skip_special_tokens=False)


# --- personal data


def python_spans(text):
    def card(s):
        d = [int(c) for c in s if c.isdigit()][::-1]
        return 14 <= len(d) <= 19 and sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(d)) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", card),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    ]
    found = [(m.start(), k, f"{n}:{m.start()}:{m.end()}") for k, (n, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(x[2] for x in sorted(found))


def test_personal_data_equals_the_plain_patterns(spark):
    mixer = random.Random(11)
    # made-up addresses and numbers
    parts = ["a@b.c", "@", ".", "_", "x", "é😀", " ", "-", "1", "255", "256", "0012", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713", "+", "(", "10.0.0.1", "\x01", "..", "5500005555555559", "\n", "\u0663"]
    texts = [None, "", "a@" + "b." * 30_000 + "c", "1" * 30_000, "1 " * 30_000, "x" * 200_000 + "@", "+1" + "." * 50_000]
    texts += ["".join(mixer.choices(parts, k=mixer.randint(1, 14))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", personal_data("text").alias("s"))
    basic = F.filter("s", lambda x: x["kind"].isin("email", "ip", "card", "phone"))
    for doc, spans in rows.select("doc_id", listed(basic)).collect():
        assert spans == python_spans(texts[doc]), texts[doc][:200]


def test_cards_are_found_with_every_digit_apart(spark):
    # made-up card numbers
    texts = ["card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 2"]
    got = spark.createDataFrame(list(enumerate(texts)), DOCS).select(listed(personal_data("text"))).collect()
    assert [r[0] for r in got] == ["card:5:36", "card:0:31", ""]


def test_checks_and_context_decide_on_further_kinds(spark):
    # made-up account and phone numbers
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "call (212) 555-0100 now", "see (212) 555-0100 now"]
    got = spark.createDataFrame(list(enumerate(texts)), DOCS).select(listed(personal_data("text"))).collect()
    assert [r[0] for r in got] == ["iban:5:32", "", "local_phone:5:19", ""]


# --- language


def test_languages_of_held_out_texts(spark):
    mixer = random.Random(2)
    letters = {"xa": "abcdeeeeio", "xb": "mnopqrzzzz", "xc": "éèàùuuuuvw"}
    rows = [(k, sentence(mixer, 60, letters[n]), n) for k, n in enumerate([*letters] * 30)]
    docs = spark.createDataFrame(rows + [(-1, None, "xa"), (-2, "x", None)], DOCS + ", lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id < 45"))
    test = spark.createDataFrame([(k, t) for k, t, _ in rows[45:]] + [(1000, None), (1001, "12 !?"), (1002, LONG)], DOCS)
    got = {r[0]: r[1] for r in test.select("doc_id", language_id.identify("text", profiles)).collect()}
    assert all(got[k]["language"] == n for k, _, n in rows[45:])
    assert got[1000]["language"] == got[1001]["language"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())
    assert test.select(language_id.identify("text", {})["language"]).distinct().collect()[0][0] == "und"


# --- language model


def test_likelihood_is_exact_and_better_than_frequencies(spark):
    mixer = random.Random(4)
    first, second = sentence(mixer, 60, "abcd").split(), sentence(mixer, 60, "mnop").split()
    texts = [" ".join(mixer.choices(first if k % 2 else second, k=mixer.randint(1, 400))) for k in range(120)] + [None, "", "Never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).toPandas()
    tokens = {k: [*words((t or "").lower()), "\n"] for k, t in enumerate(texts)}
    counts = Counter(w for k, t in tokens.items() if k % 5 for w in t)
    total = sum(counts.values())
    for row in got.itertuples():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(base) and row.n_tokens == len(tokens[row.doc_id]) and row.train_tokens == total
        assert row.n_known == sum(counts[w] > 0 for w in tokens[row.doc_id])
    held = got[got.held_out & (got.n_tokens > 50)]
    assert (held.score > held.base_score).all()
    empty = language_model.score_texts(spark.createDataFrame([], DOCS), F.lit(False))
    assert empty.count() == 0


def test_forward_recursion_sums_over_all_paths():
    mixer = np.random.default_rng(1)
    n = language_model.STATES
    model = language_model.Model(mixer.dirichlet(np.ones(n)), mixer.dirichlet(np.ones(n), n), mixer.dirichlet(np.ones(5), n).T)
    classes = np.array([0, 3, 4, 1, 1])
    total = sum(
        model.first[a] * model.emits[0, a] * model.moves[a, b] * model.emits[3, b] * model.moves[b, c] * model.emits[4, c]
        for a in range(n) for b in range(n) for c in range(n)
    )
    got = language_model.likelihood(model, classes, np.array([3, 2]))
    assert 10 ** got[0] == pytest.approx(total)


def test_expected_counts_sum_over_all_paths():
    mixer = np.random.default_rng(6)
    n = language_model.STATES
    model = language_model.Model(mixer.dirichlet(np.ones(n)), mixer.dirichlet(np.ones(n), n), mixer.dirichlet(np.ones(5), n).T)
    texts = [[0, 3, 4, 0], [1], [2, 2], [3, 1, 0]]
    chosen = np.array([True, True, False, True])
    first, moves, emits = np.zeros(n), np.zeros((n, n)), np.zeros((4, n))
    for text in np.array(texts, object)[chosen]:
        paths = list(product(range(n), repeat=len(text)))
        chance = [model.first[p[0]] * np.prod([model.moves[a, b] for a, b in zip(p, p[1:])]) * np.prod(model.emits[text, p]) for p in paths]
        for path, share in zip(paths, np.array(chance) / sum(chance)):
            first[path[0]] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
            for word, state in zip(text, path):
                if word < 4:  # the last row is for unseen words
                    emits[word, state] += share
    got = language_model.expected_counts(model, np.concatenate(texts), np.array([len(t) for t in texts]), chosen)
    assert got == pytest.approx(np.concatenate([first, moves.ravel(), emits.ravel()]), abs=1e-4)


def test_texts_of_all_lengths_learn_side_by_side_as_they_do_alone(monkeypatch):
    mixer = np.random.default_rng(8)
    n = language_model.STATES
    model = language_model.Model(mixer.dirichlet(np.ones(n)), mixer.dirichlet(np.ones(n), n), mixer.dirichlet(np.ones(5), n).T)
    lengths = mixer.integers(1, 600, 60)
    classes, chosen = mixer.integers(0, 4, lengths.sum()), mixer.random(60) < 0.8
    texts = np.split(classes, np.cumsum(lengths)[:-1])
    alone = sum(language_model.expected_counts(model, t, np.array([len(t)]), np.array([True])) for t, c in zip(texts, chosen) if c)
    for at_once in (7, 1000):
        monkeypatch.setattr(language_model, "AT_ONCE", at_once)
        assert language_model.expected_counts(model, classes, lengths, chosen) == pytest.approx(alone, rel=1e-4, abs=1e-3)


def test_a_long_text_has_one_first_state():
    n = language_model.STATES
    model = language_model.Model(np.full(n, 1 / n), np.full((n, n), 1 / n), np.full((3, n), 0.5))
    got = language_model.expected_counts(model, np.zeros(1000, int), np.array([1000]), np.array([True]))
    assert got[:n].sum() == pytest.approx(1, abs=1e-4) and got[n + n * n :].sum() == pytest.approx(1000, rel=1e-4)


# --- benchmark items


def test_rare_seeds_find_what_aligning_all_pairs_finds(spark):
    mixer = random.Random(41)
    items = [sentence(mixer, mixer.randint(8, 60)).split() for _ in range(25)]
    for item in items:
        item[2:5] = ["one", "of", "the"]
    docs = []
    for k in range(150):
        copy = []
        for word in items[k % 25]:
            kind = mixer.random() * 8 / (k % 3 + 1)
            copy += [] if kind < 0.3 else ["new"] if kind < 0.6 else [word, "added"] if kind < 0.9 else [word]
        docs.append([*sentence(mixer, 20).split(), "one", "of", "the", *sentence(mixer, 5).split(), *copy])
    want = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            codes = {w: c for c, w in enumerate({*doc, *item})}
            worth = decontamination.smith_waterman(np.array([codes[w] for w in item]), np.array([codes[w] for w in doc]))[0]
            if worth >= 0.5 * len(item):
                want.add((d, i))
    texts = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(docs)], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert len(want) > 100 and got <= want and len(got) >= 0.98 * len(want)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(texts, benchmark, all_seeds=True).collect()} >= got


def test_usual_phrases_join_no_long_item(spark):
    seeds = spark.createDataFrame([(i, 0, s, n) for i, n in ((1, 30), (2, 8)) for s in (7, i * 100, *range(i * 100, i * 100 + n - 4))],
                                  "item long, own long, seed long, words long")
    found = spark.createDataFrame([(7,)] * 50 + [(s,) for s in range(300)], "seed long")
    kept = {(r["item"], r["seed"]) for r in decontamination.rare_seeds(seeds, found).collect()}
    # a copy of 30 words shares five seeds at least, so four can be spared; one of 8 words may share a single one
    assert (1, 7) not in kept and (2, 7) in kept
    assert sum(i == 1 for i, _ in kept) == 24


def test_leaks_are_found_whole_and_edited(spark):
    mixer = random.Random(9)
    items = [(k, sentence(mixer, 30)) for k in range(12)] + [(99, None), (98, "too short"), (0, sentence(mixer, 30))]
    docs, want = [(500, None), (501, ""), (502, LONG)], set()
    for k in range(60):
        text = sentence(mixer, 200).split()
        if k % 3 == 0:
            item = k % 11 + 1
            passage = items[item][1].upper().split()
            if k % 2:
                passage[::6] = ["edited"] * len(passage[::6])
                del passage[10]
            text[50:50] = passage
            want.add((k, item))
        docs.append((k, " ".join(text)))
    found = decontamination.find_leaks(spark.createDataFrame(docs + docs[3:5], DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want and len(rows) == len(want)
    assert all(0.5 <= r["score"] <= 1 and 45 <= r["start"] < r["stop"] <= 85 for r in rows)
    none = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], "item_id long, text string"))
    assert none.count() == 0


def test_edited_copies_are_found_beside_a_whole_one(spark):
    item = [f"w{k}" for k in range(40)]
    edited = [f"x{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
    docs = [(0, " ".join(item)), *((k, " ".join([f"own{k}", *edited])) for k in (1, 2, 3)), (4, "w0 w1 w2 and nothing else")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: r["score"] for r in found.collect()} == {0: 1.0, 1: 0.625, 2: 0.625, 3: 0.625}


def test_every_text_of_an_item_is_searched_for(spark):
    mixer = random.Random(23)
    texts = [sentence(mixer, 20 + 5 * k) for k in range(4)]
    items = spark.createDataFrame([(1, x) for x in texts], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["score"]) for r in found) == [(k, 1, 1.0) for k in range(4)]


def test_smith_waterman_equals_the_full_table():
    mixer = np.random.default_rng(6)
    for _ in range(50):
        a, b = mixer.integers(0, 4, 9), mixer.integers(0, 4, 14)
        table = np.zeros((10, 15))
        for i in range(1, 10):
            for j in range(1, 15):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        worth, start, stop = decontamination.smith_waterman(a, b)
        assert worth == table.max() and 0 <= start < stop <= 14
        assert decontamination.smith_waterman(a, b[start:stop])[0] == worth


# --- repeated passages


def align(later: list[tuple[int, int]], first: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Patience diff of two documents' common lines, each given as (place, line hash) in order.

    Returns pairs of places of aligned lines, in order.
    """
    out: list[tuple[int, int]] = []
    todo = [(0, len(later), 0, len(first))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and later[a][1] == first[c][1]:
            out.append((later[a][0], first[c][0]))
            a, c = a + 1, c + 1
        while a < b and c < d and later[b - 1][1] == first[d - 1][1]:
            b, d = b - 1, d - 1
            out.append((later[b][0], first[d][0]))
        if a == b or c == d:
            continue
        here, there = Counter(x[1] for x in later[a:b]), Counter(x[1] for x in first[c:d])
        place = {first[k][1]: k for k in range(c, d) if there[first[k][1]] == 1}
        unique = [(k, place[later[k][1]]) for k in range(a, b) if here[later[k][1]] == 1 and later[k][1] in place]
        anchors = _longest_rising(unique)
        if not anchors:
            continue
        for k, j in anchors:
            out.append((later[k][0], first[j][0]))
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        todo += [(k + 1, m, j + 1, n) for (k, j), (m, n) in zip(edges, edges[1:])]
    return sorted(out)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in the second value, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        back.append(ends[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            ends.append(k)
        else:
            tops[pile], ends[pile] = value, k
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def _blocks(pairs: list[tuple[int, int]], words: dict[int, int], least: int) -> list[tuple[int, int]]:
    """Runs of aligned lines as (first place, last place) in the later document, if they have enough words."""
    out, start = [], 0
    for k in range(1, len(pairs) + 1):
        if k == len(pairs) or pairs[k][0] != pairs[k - 1][0] + 1 or pairs[k][1] != pairs[k - 1][1] + 1:
            run = [p for p, _ in pairs[start:k]]
            if run and sum(words[p] for p in run) >= least:
                out.append((run[0], run[-1]))
            start = k
    return out


def test_repeated_passages_leave_the_later_document(spark):
    mixer = random.Random(8)
    passage, other = [sentence(mixer, 20) for _ in range(3)], [sentence(mixer, 30) for _ in range(2)]
    own = [sentence(mixer, 40) for _ in range(6)]
    rows = [
        (1, "\n".join([own[0], *passage, own[1]]), "x"), (2, "\n".join([own[2], "short line", *passage]), "x"),
        (3, "\n".join(["short line", *other, own[3]]), None), (4, "\n".join([*passage, own[4], *other, ""]), "x"),
        (5, "\n".join([own[0], *passage, own[1]]), "x"), (6, None, "x"), (7, "", "x"), (7, "", "x"), (None, own[5], "x"),
    ]
    docs = spark.createDataFrame(rows, DOCS + ", removed_lines string")
    got = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_blocks(docs).collect()), key=str)
    assert got == sorted([
        (1, rows[0][1], 0), (2, own[2] + "\nshort line", 3), (3, rows[2][1], 0), (4, own[4] + "\n", 5), (5, "", 5), (6, None, 0),
        (7, "", 0), (7, "", 0), (0, own[5], 0),
    ], key=str)
    assert line_dedup.remove_repeated_blocks(docs.limit(0)).count() == 0


def test_passages_in_short_lines_and_from_several_documents_go(spark):
    mixer = random.Random(21)
    parts, own = [sentence(mixer, 20) for _ in range(3)], [sentence(mixer, 40) for _ in range(5)]
    passage = "\n\n".join(parts)
    texts = [f"{own[0]}\n\n{own[1]}", f"{own[2]}\n{passage}", f"{own[3]}\n{passage}", f"{own[2]}\n{own[0]}\n{own[2]}\n{own[4]}"]
    rows = line_dedup.remove_repeated_blocks(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_lines"]) for r in rows] == [(texts[0], 0), (texts[1], 0), (own[3], 5), (own[4], 3)]


def test_text_ids_and_clashing_columns_come_through(spark):
    passage, own = " ".join(f"p{k}" for k in range(30)), " ".join(f"o{k}" for k in range(30))
    rows = [("b", f"{own}\n{passage}", 1, "x"), ("a", passage, 2, "y"), (None, passage, 3, None), ("c", None, 4, "z")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, doc int, cuts string").withColumnsRenamed({"cuts": "row"})
    got = line_dedup.remove_repeated_blocks(docs)
    assert got.columns == ["doc_id", "text", "doc", "row", "removed_lines"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [("b", own, 1, "x", 1), ("a", passage, 2, "y", 0), (None, "", 3, None, 1),
                                                                    ("c", None, 4, "z", 0)]


def test_bit_filter_holds_every_key(spark):
    keys = [0, 1, -1, 32767, 32768, 32769, (1 << 63) - 1, -(1 << 63), bit_filter.FILTER_BITS - 1, bit_filter.FILTER_BITS]
    table = spark.createDataFrame([(k,) for k in [*keys, None]], "k long")
    bits = bit_filter.key_bits(table, "k")
    assert bit_filter.has_bit(bits, np.array(keys).view(np.uint64)).all()
    assert np.unpackbits(bits).sum() == len({k % bit_filter.FILTER_BITS for k in keys})
    assert not bit_filter.key_bits(table.limit(0), "k").any()


def test_nothing_stays_that_aligning_all_pairs_finds(spark):
    mixer = random.Random(22)
    pool = ["", "", *(sentence(mixer, n) for n in (1, 3, 5, 8, 9, 12, 14, 20, 24, 26) for _ in range(3))]
    texts = []
    for _ in range(60):
        lines = mixer.choices(pool, k=mixer.randint(1, 12))
        for source in mixer.sample(texts, min(len(texts), 2)):
            start = mixer.randrange(len(source))
            lines += source[start : start + mixer.randint(1, 8)]
        texts.append(lines)
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_blocks(docs).collect()}
    for k, lines in enumerate(texts):
        size = {p: len(words(x)) for p, x in enumerate(lines)}
        aligned, common = set(), set()
        for first in texts[:k]:
            for a, b in _blocks(align(list(enumerate(lines)), list(enumerate(first))), size, 25):
                aligned |= set(range(a, b + 1))
            for a in range(len(lines)):
                for c in range(len(first)):
                    n = 0
                    while a + n < len(lines) and c + n < len(first) and lines[a + n] == first[c + n]:
                        n += 1
                    if sum(size[p] for p in range(a, a + n)) >= 25:
                        common |= set(range(a, a + n))
        assert aligned <= common
        assert got[k]["removed_lines"] == len(common)
        assert got[k]["text"] == "\n".join(x for p, x in enumerate(lines) if p not in common)


def test_alignment_is_a_common_subsequence():
    mixer = random.Random(12)
    for _ in range(200):
        a, b = ([(k, mixer.randint(0, 9)) for k in range(mixer.randint(0, 12))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[x][1] == b[y][1] for x, y in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(align(a, a)) == len(a)


# --- quality


def test_statistics_equal_plain_counts(spark):
    mixer = random.Random(1)
    texts = [None, "", "\n \n", "a b c a b c", "x\nx\n x", LONG]
    texts += ["".join(mixer.choices(["a", "b ", "c d ", "\n", "# ", "É1", "***", "\u00a0"], k=mixer.randint(1, 60))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", quality_rules.statistics("text").alias("c")).collect()
    for doc, got in rows:
        text = texts[doc] or ""
        w = words(text)
        often = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if often[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(got)[:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), len(lines))


def test_rules_find_the_planted_thresholds(spark):
    mixer = np.random.default_rng(5)
    rows = pd.DataFrame({n: mixer.random(3000) for n in quality_rules.FEATURES})
    bad = (rows["symbols_per_word"] > 0.8) | ((rows["words"] <= 0.3) & (rows["digits"] > 0.5))
    rules = quality_rules.learn_rules(rows.assign(label=(~bad).astype(int)))
    caught = np.zeros(len(rows), bool)
    for rule in rules:
        caught |= np.logical_and.reduce([rows[n] <= at if sign == "<=" else rows[n] > at for n, sign, at in rule])
    assert (caught == bad).mean() > 0.97
    assert quality_rules.learn_rules(rows.assign(label=1)) == [] and quality_rules.learn_rules(rows.assign(label=1)[:0]) == []
    counts = spark.createDataFrame([(1, "# # # #"), (2, None)], DOCS).select("doc_id", quality_rules.statistics("text").alias("counts"))
    kept = counts.select(quality_rules.verdict([[("symbols_per_word", ">", 0.8)]])).collect()
    assert [r[0] for r in kept] == [False, True]


# --- web pages

MARKED = "<html><body><nav><a href='/'>Home</a> <a>News</a></nav><article><h1>T{0}</h1><p>One <b>bo</b>ld &amp; two.</p></article><footer>c</footer></body></html>"


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(MARKED.format(k),) for k in range(5)] + [(None,)], "html string")
    weights = html_text.learn_weights(pages)
    assert weights[""] > 0 and all(w < 0 for tag, w in weights.items() if tag)
    text = "Some words of the story stand here in a row."
    cases = {
        MARKED.format(1): "T1\nOne bold & two.",
        f"<div class=menu><a>x</a></div><div><h2>Ti\u00a0 tle</h2><p>{text}<p>{text}</div><div id='comments'><p>{text}</div>": f"Ti tle\n{text}\n{text}",
        f"<script>if (a<b) '</p>'</script><p>{text}<!-- {text} --><form>{text}</form><aside>{text}</aside>": text,
        f"<article><p>{text}<div class='ad'>{text}</div><p>{text}": f"{text}\n{text}", "": "", "<br><img>": "", "a < b": "a < b",
    }
    rows = spark.createDataFrame([(h,) for h in [*cases, None]], "html string")
    got = {r[0]: r[1] for r in rows.select("html", html_text.main_text("html", weights)).collect()}
    assert got.pop(None) == "" and got == cases
    assert html_text.learn_weights(pages.limit(0)) == {"": html_text.WORD}
    assert unescape("&amp;") == "&"


def test_articles_keep_all_their_text():
    text = "Some words of the story stand here in a row."
    weights = {"": 0.5, "p": -0.01, "td": -2.0, "other": -2.0}
    inside = {
        f"<h2 id='search-and-rescue'>Search</h2><p>{text}": f"Search\n{text}",
        f"<section id='related-work'><p>{text}</section><p>{text}": f"{text}\n{text}",
        f"<div class='social-science'>{text}</div>": text,
        f"<p>{text}<p class=notice>Gone<p>{text}": f"{text}\n{text}",
        f"<ul><li class=share>Gone<li>{text}</ul><p>{text}": f"{text}\n{text}",
        f"<p>{text}<div class='site-nav ad-slot'><div>Gone</div> gone</div><span class=ad>gone <span>gone</span> gone</span> End": f"{text}\nEnd",
        f"<p>{text}</div><aside>{text * 5}</aside><table><tr><td>1<td>2</table>": f"{text}\n1\n2",
    }
    for html, want in inside.items():
        assert html_text.extract(f"<div><p>Top</p><article>{html}</article><p>Beside</div>", weights) == want
        assert html_text.extract(f"<nav>Menu</nav><div>{html}</div><footer>Foot</footer>", {"": 1.0, "td": -0.01}) == want


def test_marks_are_not_needed():
    weights = {"": 0.5, "h1": -0.01, "p": -0.01}
    page = MARKED.format(1)
    assert html_text.extract(re.sub("</?article>", "", page), weights) == html_text.extract(page, weights) == "T1\nOne bold & two."


def test_scan_finds_the_best_of_all_runs():
    mixer = random.Random(31)
    for _ in range(300):
        scores = [mixer.choice([-2, -1, -0.5, 0, 0.5, 1, 3]) for _ in range(mixer.randint(0, 14))]
        start, stop = html_text.best_run(scores)
        assert sum(scores[start:stop]) == max(sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1))


# --- URLs


def test_rules_equal_a_search_of_all(spark):
    mixer = random.Random(7)
    hosts, paths = ["org", "a.org", "b.a.org", "aa.org", "com", ""], ["", "/", "/e", "/en/", "/en/1", "/en/12"]
    rules = {(h, p): mixer.choice(["allow", "block"]) for h in hosts[:5] for p in paths[1:] if mixer.random() < 0.5}
    urls = [None, "", "no url", "HTTP://A.ORG", "x://b.a.org?q", "x://" + "a." * 3000 + "org/en/1"]
    urls += [f"http://{mixer.choice(['', 'z.', 'www.'])}{mixer.choice(hosts)}{mixer.choice(paths)}{mixer.choice(['', '#x', '?y/', '3'])}" for _ in range(600)]
    table = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = apply_rules(table, spark.createDataFrame([(*k, v) for k, v in rules.items()] * 2, "host string, path string, verdict string"))
    seen = 0
    for row in got.collect():
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, best and "".join(best), rules.get(best, "allow"))
        seen += 1
    assert seen == len(urls)
    assert apply_rules(table, spark.createDataFrame([], "host string, path string, verdict string")).where("rule is null").count() == len(urls)


# --- spelling variants


def near_each_other(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(short) == len(long)) :] == long[k + 1 :]


def test_variant_groups_equal_brute_force(spark):
    mixer = random.Random(11)
    counts = {"a" * 4000: 3, "a" * 4001: 6, "a" * 3999 + "b": 7, "übereil": 9, "überei": 3, "ubereil": 18, "x": 1, "y": 2, "xy": 4}
    for size in range(5, 12):
        for _ in range(170):
            counts["".join(mixer.choice("abé") for _ in range(size))] = mixer.choice([3, 3, 4, 6, 9, 20, 41])
    near = {w: [v for v in counts if near_each_other(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
    assert len(got) == len(counts)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_vocabulary_counts_runs_of_latin_letters(spark):
    rows = [(1, "Apfel,apfel 3Äpfel apfel9 APFEL"), (2, None), (3, ""), (4, "Äpfel äpfel kurz kurz kurz Äpfel漢"), (4, "seltenes")]
    got = spelling.vocabulary(spark.createDataFrame(rows, DOCS).withColumn("n", F.lit(1)))
    assert {tuple(r) for r in got.collect()} == {("apfel", 4), ("Äpfel", 3)}


# --- conversations (all messages are made up for the tests)


def cheapest_edits(rows):
    """By trying everything: the least (cost, letters) over all edits, and what is said then; rows are (role, text, fault)."""
    follow = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    best = {("", 0): (0, "", ())}  # by who spoke last and the number of messages inserted in a row

    def better(table, key, value):
        if key not in table or value < table[key]:
            table[key] = value

    def insert(table):
        for run in range(3):
            for (last, n), (cost, edits, said) in list(table.items()):
                if n == run:
                    better(table, (follow[last][0], run + 1), (cost + 3, edits + "I", (*said, (follow[last], ""))))

    for role, text, fault in rows:
        insert(best)
        after = {}
        for (last, _), (cost, edits, said) in best.items():
            better(after, (last, 0), (cost + 4, edits + "D", said))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if (last + role[:1]) in ("s", "u", "su", "ua", "au"):
                    better(after, (role[0], 0), (cost + more, edits + "K", (*said, (role, text))))
                better(after, (follow[last][0], 0), (cost + more + 3, edits + "R", (*said, (follow[last], text))))
        best = after
    insert(best)
    return min(v for (last, _), v in best.items() if last in ("", "a"))


@pytest.mark.parametrize("block_bits", [1, 2, 16])
def test_repaired_conversations_equal_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    mixer = random.Random(13)
    texts = ["Yes.", "No!", "Why?", "It is so. ", "and then", "", " \t", None, "One.", "Two.", "Three.", "Four\x85", "Five.", "Six?\n"]
    rows = []
    for conv in range(60):
        for turn in range(mixer.randrange(1, 12)):
            role = mixer.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            rows.append((conv, turn + (turn > 4), role, mixer.choice(texts)))
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), (77, None, "system", "Be kind."), (77, None, "system", "Be kind.")]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
                                                .withColumn("place", F.lit("x")))
    said = {}
    for r in repair.messages.orderBy("place").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    report = {r.conv_id: r for r in repair.report.collect()}
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(repair.messages).collect()}
    assert set(report) == {r[0] for r in rows} and set(said) == set(hashes)
    for conv, got in report.items():
        own = sorted(((t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv), key=lambda x: (x[0] is not None, x))
        marked, seen = [], set()
        for _, role, text in own:
            kept = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, edits, want = cheapest_edits(marked)
        assert (got.cost, got.audit, tuple(said.get(conv, ()))) == (cost, edits, want), (conv, marked)
        assert [got[x] for x in ("blank", "duplicate", "truncated")] == [[m[2] for m in marked].count(x) for x in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum((a[0][0] + b[0][0]) not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        turns = {t for t, *_ in own if t is not None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        if want:
            assert hashes[conv] == hashlib.sha256("\n".join(":".join(x) for x in want).encode()).hexdigest()


def test_no_conversations(spark):
    repair = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.messages.count() == repair.report.count() == conversations.digests(repair.messages).count() == 0


# --- similar sets of shingles


def test_similar_groups_equal_brute_force(spark):
    mixer = random.Random(12)
    common = sentence(mixer, 30)
    texts = [None, "", " \t", "one", "One", "one two", "a b c d", "A b c  d", "a b c d e", LONG, LONG + " end", common]
    for size in (8, 30, 60, 60, 150, 300):
        base = sentence(mixer, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 3, 4, 5, 6, 8):
            text = list(base)
            for _ in range(edits):
                text[mixer.randrange(size)] = mixer.choice(["changed", "edited"])
            texts.append(" ".join(text[: size - edits // 3]) + mixer.choice(["", "", " " + common]))
    rows = [(k + 10, t) for k, t in enumerate(texts)] + [(3, "One two"), (None, "a b c d"), (9, None)]
    sets = []
    for _, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    assert 15 < len(set(group)) < len(group) - 20
    first = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in set(group)}
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS).withColumn("n", F.lit("x"))).collect()
    want = [(d, len(s), first[g]) for (d, _), s, g in zip(rows, sets, group)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert jaccard_join.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    mixer = random.Random(7)
    base = sentence(mixer, 100).split()
    texts = []
    for _ in range(60):  # about half of all pairs are similar
        text = list(base)
        for k in mixer.sample(range(100), mixer.choice([1, 2, 3])):
            text[k] = f"changed{mixer.random()}"
        texts.append(text)
    sets = [{tuple(t[k : k + 5]) for k in range(96)} for t in texts]
    rows = [[len(a & b) * 100 >= 80 * len(a | b) for b in sets] for a in sets]
    first = list(range(60))
    for _ in range(60):
        first = [min(first[b] for b in range(60) if rows[a][b]) for a in range(60)]
    monkeypatch.setattr(jaccard_join, "LEADER_ROUNDS", 0)  # leave all of it to the comparison in blocks
    got = jaccard_join.similar_groups(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(first))
