"""Quality filtering by a learned decision list over text statistics.

Sequential covering learns one rule after another from labelled documents.  A
rule is a conjunction of thresholds on statistics: it grows by the condition
that gains most information on two thirds of the rows, and is pruned from its
end on the other third.  Rows that a rule covers are set aside before the next
one is learned.  The list becomes one ordered conditional expression in Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.words import split_words, text_function

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
          "n_lone_marks")
SYMBOLS = b"#*$%&|<>"
#: Statistics that rules test, from the counts.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "upper_case": "n_upper / word_chars",
    "digits": "n_digits / word_chars",
    "lone_marks": "n_lone_marks / n_words",
}
#: Labelled documents that rules are learned from, at most.
LABELLED_ROWS = 20_000

Rule = list[tuple[str, str, float]]


def statistics(text: str | Column) -> Column:
    """A struct of :data:`COUNTS` for a text column.

    Words are separated by ASCII white space; repeated words stand in a window
    of three words that the text has twice or more; duplicate lines hold a word
    and equal an earlier line; lone marks are words without letter or digit.  A
    null or empty text has zeros.
    """

    def work(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        words, offsets = split_words(texts)
        n_words = np.diff(offsets)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values.astype(np.int64))])[offsets])

        coded = words.dictionary_encode()
        code, distinct = np.asarray(coded.indices).astype(np.int64), coded.dictionary

        def per_word(values: pa.Array) -> np.ndarray:
            values = np.asarray(values).astype(np.int64)
            return per_text(values[code]) if len(values) else np.zeros(len(n_words), np.int64)

        marks = pc.utf8_length(pc.replace_substring_regex(distinct, r"[^#*$%&|<>]", ""))
        chars = pc.utf8_length(distinct)
        upper = pc.utf8_length(pc.replace_substring_regex(distinct, r"[^\p{Lu}]", ""))
        digits = pc.utf8_length(pc.replace_substring_regex(distinct, r"[^\p{Nd}]", ""))
        lone = pc.invert(pc.match_substring_regex(distinct, r"[\p{L}\p{N}]"))

        # windows of three words as numbers, one pair after another
        repeated = np.zeros(len(code), np.int64)
        if len(code) > 2:
            text = np.repeat(np.arange(len(n_words)), n_words)
            pair = pd.factorize(code[:-1] * len(distinct) + code[1:])[0]
            window = pd.factorize(pair[:-1].astype(np.int64) * len(distinct) + code[2:])[0]
            inside = np.flatnonzero(text[2:] == text[:-2])
            if len(inside):
                own = pd.factorize(window[inside].astype(np.int64) * len(n_words) + text[inside])[0]
                often = inside[np.bincount(own)[own] > 1]
                for k in range(3):
                    repeated[often + k] = 1

        lines = pc.split_pattern(texts, "\n")
        line_text = np.repeat(np.arange(len(n_words)), np.asarray(pc.list_value_length(lines)))
        flat = lines.flatten()
        full = np.asarray(pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0))
        line_text = line_text[full]
        line = np.asarray(flat.filter(pa.array(full)).dictionary_encode().indices).astype(np.int64)
        n_lines = np.bincount(line_text, minlength=len(n_words))
        first = pd.unique(line * len(n_words) + line_text) % max(1, len(n_words))
        n_dup = n_lines - np.bincount(first, minlength=len(n_words))
        columns = [n_words, per_word(chars), per_word(marks), n_dup, per_text(repeated), n_lines, per_word(upper),
                   per_word(digits), per_word(lone)]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(COUNTS))

    return text_function(work, ", ".join(f"{c} bigint" for c in COUNTS))(text)


def features(counts: str = "counts") -> dict[str, Column]:
    """The statistics that rules test, from a struct column of :data:`COUNTS`; 0 where a text has no words."""
    out = {}
    for name, formula in FEATURES.items():
        above, _, below = formula.partition(" / ")
        value = F.col(f"{counts}.{above}").cast("double")
        if below:
            value = F.coalesce(F.try_divide(value, F.col(f"{counts}.{below}")), F.lit(0.0))
        out[name] = value
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                        document: str = "doc_id", most: int = LABELLED_ROWS) -> pd.DataFrame:
    """Statistics and labels of at most ``most`` labelled documents, those with the lowest hashes of their ids."""
    named = labels.where(F.col(label).isNotNull() & F.col(document).isNotNull())
    chosen = named.groupBy(document).agg(F.min(label).alias("_label")).orderBy(F.xxhash64(document), document).limit(most)
    rows = docs.select(document, F.col(text).alias("_text")).join(F.broadcast(chosen), document)
    stats = rows.select("_label", statistics("_text").alias("counts"))
    return stats.select(F.col("_label").alias("label"), *(c.alias(n) for n, c in features().items())).limit(2 * most).toPandas()


def learn_rules(rows: pd.DataFrame, bad: object = 0, most_rules: int = 12, most_conditions: int = 4) -> list[Rule]:
    """Learn an ordered list of rules that tell rows labelled ``bad`` from the others.

    A rule holds if all its conditions (statistic, ``<=`` or ``>``, threshold) do.
    Learning ends when a new rule is right on less than three quarters of the
    held-out rows that it covers.  Without rows of both kinds there are no rules.
    """
    names = [c for c in rows.columns if c != "label"]
    x, y = rows[names].to_numpy(float), (rows["label"] == bad).to_numpy()
    rules: list[Rule] = []
    mixer = np.random.default_rng(7)
    while len(rules) < most_rules and y.any() and not y.all():
        held = mixer.random(len(y)) < 1 / 3
        rule = _grow(x[~held], y[~held], names, most_conditions)
        rule = _prune(x[held], y[held], names, rule)
        covered = _holds(x, names, rule)
        right = y[held & covered]
        if not rule or len(right) < 3 or right.mean() < 0.75:
            break
        rules.append(rule)
        x, y = x[~covered], y[~covered]
    return rules


def _holds(x: np.ndarray, names: list[str], rule: Rule) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, sign, at in rule:
        value = x[:, names.index(name)]
        out &= value <= at if sign == "<=" else value > at
    return out


def _grow(x: np.ndarray, y: np.ndarray, names: list[str], most: int) -> Rule:
    rule: Rule = []
    while len(rule) < most and y.any() and not y.all():
        before, best = math.log2(y.mean()), (0.0, None)
        for k, name in enumerate(names):
            order = np.argsort(x[:, k], kind="stable")
            value, good = x[order, k], np.cumsum(y[order])
            cuts = np.flatnonzero(value[1:] > value[:-1])
            for sign, p, n in (("<=", good[cuts], cuts + 1), (">", good[-1] - good[cuts], len(y) - cuts - 1)):
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
                if len(gain) and gain.max() > best[0] + 1e-9:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), (name, sign, float((value[at] + value[at + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        kept = _holds(x, names, rule[-1:])
        x, y = x[kept], y[kept]
    return rule


def _prune(x: np.ndarray, y: np.ndarray, names: list[str], rule: Rule) -> Rule:
    """The beginning of a rule that tells most held-out rows apart."""
    def worth(part: Rule) -> float:
        covered = y[_holds(x, names, part)]
        return (2 * covered.sum() - len(covered)) / len(covered) if len(covered) else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])


def verdict(rules: list[Rule], counts: str = "counts") -> Column:
    """The decision list as one conditional expression: false for the first rule that holds, true if none does."""
    value = features(counts)
    out = F.when(F.lit(False), False)
    for rule in rules:
        holds = F.lit(True)
        for name, sign, at in rule:
            holds = holds & (value[name] <= at if sign == "<=" else value[name] > at)
        out = out.when(holds, False)
    return out.otherwise(True)
