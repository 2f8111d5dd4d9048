"""A hidden Markov language model trained by Baum-Welch over the whole corpus.

Hidden states emit classes of words: every frequent word is a class, other words
share one with those that end alike.  A word's probability in a state is that of
its class, times the word's share of the class.  Counts of all words come from
all training texts.  Words never seen in training have one small probability
together, the same in every state.

Texts are coded once, a few megabytes at a time.  A round of Baum-Welch adds up
expected counts over all tasks, so that only the model itself, whose size is
fixed, passes through the driver.  Scores come from the scaled forward recursion
over whole texts and are exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.storage import stored
from freshet.llm.words import coded_words, slices

STATES = 8
#: Frequent words with a class of their own, and classes by ending for all others.
FREQUENT, ENDINGS = 2048, 2048
#: Rounds of training; each takes all training texts.
ROUNDS = 7
#: Words that training follows in one go, so that one long text takes no longer than many short ones; scores follow whole texts.
STRETCH = 256
#: Stretches that training follows side by side; so few stay in a core's cache.
AT_ONCE = 1024
#: Share of the overall class frequencies in each state's.
SMOOTHING = 0.05
END = "\n"


class Model(NamedTuple):
    first: np.ndarray  # of a text's first state
    moves: np.ndarray  # from state to state
    emits: np.ndarray  # of a class in a state; the row after the last is for unseen words


def _code(docs: DataFrame, kind: str) -> DataFrame:
    """Texts as word codes, some megabytes a row, with the row's distinct words and their training counts."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, offsets = coded_words(batch.column(2), lower=True)
            ends = offsets[1:] + np.arange(len(batch))
            tokens = np.full(len(codes) + len(batch), len(words), np.int32)
            inner = np.ones(len(tokens), bool)
            inner[ends] = False
            tokens[inner] = codes
            lengths = np.diff(offsets) + 1
            train = np.repeat(~np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool), lengths)
            counts = np.bincount(tokens[train], minlength=len(words) + 1)
            name = int.from_bytes(os.urandom(8)) >> 1
            one = np.array([0, batch.num_rows], np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([name]),
                pa.ListArray.from_arrays(pa.array(one), batch.column(0)),
                pa.ListArray.from_arrays(pa.array(one), batch.column(1)),
                pa.ListArray.from_arrays(pa.array(one), pa.array(lengths.astype(np.int32))),
                _list(pa.array(tokens)), _list(pa.concat_arrays([words.cast(pa.string()), pa.array([END])])),
                _list(pa.array(counts.astype(np.int64))),
            ], ["block", "docs", "held", "lengths", "tokens", "words", "counts"])

    return docs.mapInArrow(code, f"block bigint, docs array<{kind}>, held array<boolean>, lengths array<int>, "
                                 "tokens array<int>, words array<string>, counts array<bigint>")


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _classes(vocabulary: DataFrame) -> DataFrame:
    """Add ``class`` to the vocabulary."""
    top = [r["word"] for r in vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    own = vocabulary.sparkSession.createDataFrame(list(enumerate(top)), "own int, word string")
    ending = F.pmod(F.xxhash64(F.right("word", F.lit(3))), F.lit(ENDINGS)).cast("int") + FREQUENT
    return vocabulary.join(F.broadcast(own), "word", "left").select("word", "n", F.coalesce("own", ending).alias("class"))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", document: str = "doc_id", seed: int = 7) -> DataFrame:
    """Train on the rows that ``held_out`` doesn't name and score all rows.

    A text's tokens are its words (A to Z lower-cased) and one end.  Returns a row
    for each row of ``docs``: ``document``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    by add-one word frequencies) and ``score`` (by the model).  Null texts count as
    empty ones; without training texts every word is unseen.
    """
    rows = docs.select(F.col(document).alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    blocks = stored(_code(rows, kind), "coded-texts")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "x")).select(
        "block", "code", "x.words", "x.counts"
    )
    vocabulary = words.where("counts > 0").groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n"))
    vocabulary = stored(_classes(stored(vocabulary, "word-counts")), "vocabulary")
    totals = np.zeros(FREQUENT + ENDINGS)
    size = 0
    for row in vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row["class"]] = row["n"]
        size += row["v"]
    seen = int(totals.sum())
    unseen = 1.0 / (seen + size + 1)

    def look_up(block: pa.Table, found: pa.Table) -> pa.Table:
        codes = np.asarray(found["code"])
        n, sort = np.zeros(len(codes)), np.full(len(codes), len(totals))
        known = np.asarray(found["n"].is_valid())
        n[codes[known]] = np.asarray(found["n"].drop_null())
        sort[codes[known]] = np.asarray(found["class"].drop_null())
        within = np.full(len(n), np.log10(unseen))
        some = n > 0
        within[some] = np.log10((1 - unseen) * n[some] / totals[sort[some]])
        tokens = np.asarray(block["tokens"].chunk(0).flatten())
        lengths = np.asarray(block["lengths"].chunk(0).flatten())
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x[tokens], starts) for x in (some.astype(np.int64), np.log10((n + 1) * unseen), within)]
        return pa.table({
            "docs": block["docs"], "held": block["held"], "lengths": block["lengths"],
            "known": _list(pa.array(sums[0])), "base": _list(pa.array(sums[1])), "within": _list(pa.array(sums[2])),
            "classes": _list(pa.array(sort[tokens].astype(np.int16))),
        })

    asked = words.select("block", "code", F.col("words").alias("word")).join(vocabulary, "word", "left").select(F.col("block").alias("of"), "code", "n", "class")
    coded = stored(
        blocks.select("block", "docs", "held", "lengths", "tokens").groupBy("block").cogroup(asked.groupBy("of")).applyInArrow(
            look_up, f"docs array<{kind}>, held array<boolean>, lengths array<int>, known array<bigint>, "
                     "base array<double>, within array<double>, classes array<smallint>"), "classed-texts")
    model = _train(coded.select("held", "lengths", "classes"), totals / max(seen, 1), seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                columns = [c.slice(k, 1).flatten() for c in batch.columns]
                lengths, classes = np.asarray(columns[2]), np.asarray(columns[6])
                own = likelihood(model, classes, lengths) + np.asarray(columns[5])
                yield pa.RecordBatch.from_arrays(
                    [*columns[:2], pa.array(lengths.astype(np.int64)), columns[3], columns[4], pa.array(own)],
                    ["doc", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    scored = coded.mapInArrow(score, f"doc {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("doc").alias(document), "held_out", "n_tokens", "n_known",
                         F.lit(seen).cast("bigint").alias("train_tokens"), "base_score", "score")


def _train(coded: DataFrame, frequency: np.ndarray, seed: int) -> Model:
    """Baum-Welch from a random start: each round's expected counts come from all tasks and make the next model."""
    mixer = np.random.default_rng(seed)
    emits = frequency[:, None] * mixer.uniform(0.5, 1.5, (len(frequency), STATES))
    stay = np.full((STATES, STATES), 0.02 / max(1, STATES - 1)) + np.eye(STATES) * 0.98
    model = _model(np.full(STATES, 1.0), stay, emits, frequency)
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for k in range(batch.num_rows):
                    held, lengths, classes = (c.slice(k, 1).flatten() for c in batch.columns)
                    chosen = ~np.asarray(held.to_numpy(zero_copy_only=False), bool)
                    counts = expected_counts(model, np.asarray(classes), np.asarray(lengths), chosen)
                    total = counts if total is None else total + counts
            if total is not None:
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

        total = np.zeros(STATES + STATES * STATES + len(frequency) * STATES)
        for row in coded.mapInArrow(expect, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
            total[row["at"]] = row["n"]
        if total.any():
            first, moves, emits = np.split(total, [STATES, STATES + STATES * STATES])
            model = _model(first + 1, moves.reshape(STATES, STATES) + 0.1, emits.reshape(-1, STATES), frequency)
    return model


def _model(first: np.ndarray, moves: np.ndarray, emits: np.ndarray, frequency: np.ndarray) -> Model:
    """Probabilities from counts; a state's emissions lean a little on the overall frequencies."""
    emits = (1 - SMOOTHING) * emits / np.maximum(emits.sum(axis=0), 1e-300) + SMOOTHING * frequency[:, None]
    emits /= np.maximum(emits.sum(axis=0), 1e-300)
    return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), np.vstack([emits, np.ones(STATES)]))


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Expected counts of first states, moves and emissions over the ``chosen`` texts, in one array.

    Texts are cut into stretches of :data:`STRETCH` words.  A stretch within a text
    starts from the states' usual shares and counts no first state.
    """
    first, moves = model.first.astype(np.float32), model.moves.astype(np.float32)
    usual = np.linalg.matrix_power(model.moves, 1 << 12).mean(axis=0).astype(np.float32)
    unseen = len(model.emits) - 1
    emits = np.vstack([model.emits, np.ones(STATES)]).astype(np.float32)  # and a row for what follows a stretch's end
    back, every = np.ascontiguousarray(moves.T), np.ones((STATES, STATES), np.float32)
    starts = np.cumsum(lengths) - lengths
    pieces = -(-lengths[chosen] // STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(starts[chosen], pieces) + within * STRETCH
    size = np.minimum(np.repeat((starts + lengths)[chosen], pieces) - begin, STRETCH)
    out = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((unseen, STATES))]
    order = np.argsort(size)
    for part in np.array_split(order, -(-len(order) // AT_ONCE) or 1):
        if not len(part):
            continue
        steps = int(size[part].max())
        at = begin[part] + np.arange(steps)[:, None]
        real = np.arange(steps)[:, None] < size[part]
        seen = np.where(real, classes[np.minimum(at, len(classes) - 1)], unseen + 1)
        ended = np.searchsorted(size[part], np.arange(steps), side="right")  # the shortest stretches come first
        alpha = np.empty((steps, len(part), STATES), np.float32)
        alpha[0] = np.where(within[part, None] == 0, first, usual)
        likely = emits.take(seen, axis=0)
        for t in range(steps):
            if t:
                np.matmul(alpha[t - 1], moves, out=alpha[t])
            alpha[t] *= likely[t]
            scale = alpha[t] @ every  # the sum over all states, for each of them
            alpha[t] /= scale
            likely[t] /= scale
        beta = np.ones((len(part), STATES), np.float32)
        pairs = np.zeros((STATES, STATES))
        for t in range(steps - 1, 0, -1):
            ahead = likely[t] * beta
            alpha[t] *= beta
            pairs += alpha[t - 1, ended[t] :].T @ ahead[ended[t] :]
            np.matmul(ahead, back, out=beta)
        alpha[0] *= beta
        out[0] += alpha[0][within[part] == 0].sum(axis=0)
        out[1] += pairs * moves
        flat = seen.ravel()
        for k in range(STATES):
            out[2][:, k] += np.bincount(flat, alpha[:, :, k].ravel(), minlength=unseen + 2)[:unseen]
    return np.concatenate([x.ravel() for x in out])


def likelihood(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's classes, by the scaled forward recursion over all its words."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    live = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    total, every = np.zeros(len(lengths)), np.ones((STATES, STATES))
    state = np.broadcast_to(model.first, (len(sizes), STATES))
    for t, n in enumerate(live):
        state = (state[:n] @ model.moves if t else state) * model.emits.take(classes[starts[:n] + t], axis=0)
        scale = state @ every
        total[:n] += np.log10(scale[:, 0])
        state /= scale
    out = np.empty(len(lengths))
    out[order] = total
    return out
