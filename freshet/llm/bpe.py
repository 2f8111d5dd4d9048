"""Encoding and decoding with a word-level byte-pair vocabulary.

Frequent words are compiled once into a transducer (:mod:`freshet.llm.lexicon`)
that gives their ids directly.  Any other word goes through the vocabulary's
merges, many words at a time.  Both ways give the same ids, so which words are
in the lexicon changes the speed and nothing else.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.lexicon import Lexicon, build
from freshet.llm.words import coded_words, slices, text_function

#: Most frequent words that are compiled into the lexicon.
LEXICON_WORDS = 32_768
NO_MERGE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merges and split pattern read from a tokenizer file with byte-level pieces and word ends.

    The file's normalization must be composition (NFC), white space to one space
    and lower case, its decoder none: pieces are joined by spaces.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or model["unk_token"] or model["byte_fallback"]:
            raise ValueError(f"{path} isn't a lower-case word-level byte-pair tokenizer")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.pieces = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for piece, k in {**ids, **self.special}.items():
            self.pieces[k] = piece
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + end] for c in letters], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        # ranks of all pairs of bytes, within a word and at its end: most pairs looked up are these
        self.byte_ranks = np.stack([self._rank(np.repeat(self.inner, 256), np.tile(x, 256)) for x in (self.inner, self.last)])

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(rf"\n|{self.pattern}")

    @cached_property
    def _specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the number of ids of each.  Words hold no line feed."""
        text = "\n".join(words)
        if any(x in text for x in self.special):
            return self._encode_with_specials(words)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() alone would end words in "ς"
        parts = pa.array(self._split.findall(text.lower()), pa.string())
        ends = np.asarray(pc.equal(parts, "\n"))
        owner = np.cumsum(ends)[~ends]
        ids, part = self._merge(parts.filter(pa.array(~ends)))
        return ids, np.bincount(owner[part], minlength=len(words))

    def _encode_with_specials(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As above, where the text of a special token within a word gives that token."""
        cut = [self._specials.split(word) for word in words]
        ids, counts = self.encode_words([x for parts in cut for x in parts[::2]])
        plain = iter(np.split(ids, np.cumsum(counts)[:-1]))
        found = [
            np.concatenate([[self.special[x]] if k % 2 else next(plain) for k, x in enumerate(parts)]) for parts in cut
        ]
        return np.concatenate(found).astype(np.int64), np.array([len(x) for x in found])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_MERGE)

    def _merge(self, parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of every part: in each round, each part's first pair by rank, wherever it stands.

        Returns the ids in order and the part that each belongs to.
        """
        data, bounds = _bytes_of(parts)
        lengths = np.diff(bounds)
        symbol, part = self.inner[data], np.repeat(np.arange(len(parts), dtype=np.int32), lengths)
        ends = np.cumsum(lengths) - 1
        symbol[ends] = self.last[data[ends]]
        rank = np.full(len(symbol), NO_MERGE, np.int32)
        if len(data):
            pair = data[:-1].astype(np.int32) << 8 | data[1:]
            pair[ends[lengths > 1] - 1] += 1 << 16
            rank[:-1] = self.byte_ranks.ravel()[pair]
            rank[ends] = NO_MERGE
        place = np.arange(len(symbol), dtype=np.int32)
        out_symbol, out_part, out_place = [], [], []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sizes = np.diff(np.append(first, len(part)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = least == NO_MERGE
            if over.any():
                out_symbol.append(symbol[over])
                out_part.append(part[over])
                out_place.append(place[over])
                symbol, part, rank, place, least = (x[~over] for x in (symbol, part, rank, place, least))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == least)
            # of overlapping pairs, as in "aaa", every other one merges
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbol, part, rank, place = symbol[keep], part[keep], rank[keep], place[keep]
            for x in (moved, moved[moved > 0] - 1):
                pair = x[x + 1 < len(symbol)]
                rank[x] = NO_MERGE
                pair = pair[part[pair] == part[pair + 1]]
                rank[pair] = self._rank(symbol[pair], symbol[pair + 1])
        if not out_symbol:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbol, part, place = map(np.concatenate, (out_symbol, out_part, out_place))
        order = np.argsort(place)
        return symbol[order], part[order]


def _bytes_of(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values of a new array, and where each value starts."""
    if not len(words):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = words.buffers()
    bounds = np.frombuffer(bounds, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def frequent_words(docs: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """About the ``most`` most frequent words of all documents; ties go to the smaller word.

    All texts are counted, a few megabytes at a time.  A word that occurs once in
    such a piece isn't passed on from it: it is either rare or counted elsewhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, _ = coded_words(batch.column(0))
            n = np.bincount(codes, minlength=len(words))
            often = np.flatnonzero(n > 1)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(often)), pa.array(n[often].astype(np.int64))], ["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in totals.orderBy(F.desc("n"), "word").limit(most).collect()]


def compile_lexicon(vocabulary: Vocabulary, words: list[str]) -> bytes:
    """The transducer of ``words`` and their ids."""
    words = list(dict.fromkeys(words))
    ids, counts = vocabulary.encode_words(words)
    cuts = np.cumsum(counts)[:-1]
    return build({w.encode(): x.tolist() for w, x in zip(words, np.split(ids, cuts))} if words else {})


class _Encoder:
    """Encodes pieces of a text column; the lexicon is mapped when a worker first needs it."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        self.vocabulary, self.data = vocabulary, lexicon

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "data": self.data}

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.data)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, codes, offsets = coded_words(texts)
        data, bounds = _bytes_of(words)
        place = self.lexicon.find(data, bounds[:-1], bounds[1:])
        unseen = np.flatnonzero(place < 0)
        ids, counts = self.vocabulary.encode_words(words.take(pa.array(unseen)).to_pylist())
        # ids of all distinct words in one array: the lexicon's, then the merged ones
        known = self.lexicon
        start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        seen = place >= 0
        start[seen] = known.starts[place[seen]]
        size[seen] = known.starts[place[seen] + 1] - start[seen]
        start[unseen] = len(known.ids) + np.cumsum(counts) - counts
        size[unseen] = counts
        pool = np.concatenate([known.ids, ids]).astype(np.int32)
        sizes = size[codes]
        ends = np.cumsum(sizes)
        flat = pool[np.repeat(start[codes] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        bounds = np.concatenate([[0], ends])[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def encode(text: str | Column, vocabulary: Vocabulary, lexicon: bytes) -> Column:
    """Token ids of a text column, as an array of integers; a null or empty text has none."""
    return text_function(_Encoder(vocabulary, lexicon), "array<int>")(text)


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of token ids: their pieces, joined by one space; null or no ids give an empty text."""
    pieces = vocabulary.pieces

    def over(values: pa.Array) -> pa.Array:
        table = pa.array(pieces, pa.string())
        out = []
        for start in range(0, len(values), 1000):
            part = values.slice(start, 1000)
            counts = np.asarray(pc.fill_null(pc.list_value_length(part), 0))
            flat = table.take(part.flatten())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), flat)
            out.append(pc.binary_join(lists, " "))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    over.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(over, "string")(ids)
