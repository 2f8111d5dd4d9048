"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or it has an optional system message and then
user and assistant messages in turn.  A message can be kept, given another role
or deleted, and an empty message can be inserted before it or at the end.  These
edits are the arcs of a lattice with one layer for every message and four nodes
in a layer: nothing said yet, and a system, user or assistant message said last.

An auction finds the shortest paths.  Every node has a price, a lower bound of
what is left to pay from there on.  A path grows from its last node over an arc
that the prices allow for, or, where there is none, raises that node's price and
draws back.  In the end, the arcs that the prices just pay for are those of the
cheapest repairs; of these the one whose edits come first in the alphabet is taken.

Messages are sorted over the whole table and handled in blocks.  A conversation
that reaches over several blocks is joined up from what each block costs between
any two nodes, so that no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Messages in a block: two to the power of this.
BLOCK_BITS = 16
WHITE_SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# What was said last: nothing, or a message by one of these.  The numbers index the lists below.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = (None, "system", "user", "assistant")
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: What it costs to end a conversation there, and how many messages that inserts.
ENDS = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: More than any two nodes of a layer differ in what is left to pay.
APART = 16


class Repair(NamedTuple):
    """``messages`` of the repaired conversations, and a ``report`` with one row for each conversation."""

    messages: DataFrame
    report: DataFrame


def _arcs(symbol: int, last: int) -> Iterator[tuple[str, int, bool, int]]:
    """Edits before or at a message: letter, cost, whether the message is done with, and who spoke last then.

    ``symbol`` is the message's role (0 for any other) plus four times its fault.
    """
    role, fault = symbol & 3, symbol >> 2
    yield DELETE, DELETE_COST, True, last
    yield INSERT, INSERT_COST, False, FOLLOWING[last]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if role and (role == FOLLOWING[last] or (role, last) == (SYSTEM, NOTHING)):
            yield KEEP, more, True, role
        yield REROLE, REROLE_COST + more, True, FOLLOWING[last]


_ARCS = [[list(_arcs(symbol, last)) for last in range(4)] for symbol in range(16)]


def auction_prices(symbols: bytes, ends: tuple[int, ...]) -> list[list[int]]:
    """What is left to pay at every node of the lattice, given what is left to pay behind its last layer.

    All nodes are origins, those of the last layers first, so that a path ends as soon as it reaches a known price.
    """
    prices = [list(ends)]
    for symbol in reversed(symbols):
        onward, own, known = prices[-1], [min(prices[-1])] * 4, [False] * 4
        for origin in range(4):
            path = [origin]
            while path and not known[path[-1]]:
                node = path[-1]
                offers = [(cost + (onward if done else own)[after], done, after) for _, cost, done, after in _ARCS[symbol][node]]
                price, done, after = min(offers)
                if own[node] < price:
                    own[node] = price
                    if len(path) > 1:
                        path.pop()
                elif done:
                    break
                else:
                    path.append(after)
            for node in path:
                known[node] = True
        prices.append(own)
    return prices[::-1]


def trace(symbols: bytes, prices: list[list[int]], last: int) -> tuple[str, int]:
    """Follow the arcs that the prices just pay for, the first letter of the alphabet first: the edits, and who spoke last."""
    edits = []
    for k, symbol in enumerate(symbols):
        done = False
        while not done:
            here = prices[k][last]
            edit, done, last = min((edit, done, after) for edit, cost, done, after in _ARCS[symbol][last]
                                   if here == cost + prices[k + done][after])
            edits.append(edit)
    return "".join(edits), last


@lru_cache(maxsize=2048)
def repaired(symbols: bytes, last: int = NOTHING, ends: tuple[int, ...] = ENDS) -> tuple[str, int, int]:
    """The edits of the cheapest repair, what they and all later ones cost, and who spoke last."""
    prices = auction_prices(symbols, ends)
    return *trace(symbols, prices, last), prices[0][last]


def _crossings(symbols: bytes) -> tuple[list[int], list[int]]:
    """The cost of getting through a block from each node to each node (-1 if that never pays), and the order of the edits."""
    costs, order = [], []
    through = [auction_prices(symbols, tuple(0 if k == end else APART for k in range(4))) for end in range(4)]
    for last in range(4):
        found = [trace(symbols, prices, last) for prices in through]
        costs += [prices[0][last] if found[end][1] == end else -1 for end, prices in enumerate(through)]
        order += [sorted(found).index(x) for x in found]
    return costs, order


def _join_blocks(table: pa.Table) -> pa.Table:
    """For one conversation's blocks: who spoke last before each one, and what is left to pay behind it."""
    table = table.sort_by("first")
    costs, order = (np.array(table[c].to_pylist()).reshape(-1, 4, 4) for c in ("costs", "order"))
    behind = [np.array(ENDS)]
    for cost in costs[:0:-1]:
        behind.append(np.where(cost < 0, np.iinfo(np.int32).max, cost + behind[-1]).min(axis=1))
    behind.reverse()
    last, entries = NOTHING, []
    for cost, rank, ends in zip(costs, order, behind):
        entries.append(last)
        last = min((cost[last][k] + ends[k], rank[last][k], k) for k in range(4) if cost[last][k] >= 0)[2]
    before = [None, *table["role"].to_pylist()[:-1]]
    return pa.table({"block": table["block"], "first": table["first"], "last": pa.array(entries, pa.int32()),
                     "before": pa.array(before, pa.int32()), "ends": pa.array([x.tolist() for x in behind], pa.list_(pa.int64()))})


def _pieces(table: pa.Table) -> tuple[pa.Table, np.ndarray, bytes]:
    """A block's messages in order, where each conversation starts (and the end), and all symbols."""
    table = table.sort_by("place")
    symbols = np.asarray(table["symbol"]).astype(np.uint8)
    return table, np.append(np.flatnonzero(np.asarray(table["opens"]) | (np.arange(len(symbols)) == 0)), len(symbols)), symbols.tobytes()


def _edge_blocks(table: pa.Table) -> pa.Table:
    """The first and the last conversation of a block may go on outside it: what it costs to get through them."""
    table, starts, symbols = _pieces(table)
    edges = sorted({0, len(starts) - 2})
    found = [_crossings(symbols[starts[k] : starts[k + 1]]) for k in edges]
    return pa.table({
        "conversation": table["conversation"].take(pa.array(starts[edges])), "block": table["block"].take(pa.array(starts[edges])),
        "first": table["place"].take(pa.array(starts[edges])), "role": pa.array([symbols[starts[k + 1] - 1] & 3 for k in edges], pa.int32()),
        "costs": pa.array([x[0] for x in found], pa.list_(pa.int32())), "order": pa.array([x[1] for x in found], pa.list_(pa.int32())),
    })


_SAID = pa.struct([("role", pa.string()), ("key", pa.int64()), ("key2", pa.int64())])


def _repair_block(table: pa.Table, edges: pa.Table) -> pa.Table:
    """Edit all conversations, or parts of them, in a block."""
    table, starts, symbols = _pieces(table)
    known = {row["first"]: row for row in edges.to_pylist()}
    places, roles = table["place"].to_pylist(), table["role"].to_pylist()
    keys = list(zip(table["key"].to_pylist(), table["key2"].to_pylist()))
    out = []
    for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist()):
        edge = known.get(places[start]) or {"last": NOTHING, "before": None, "ends": ENDS}
        part, last = symbols[start:stop], edge["last"]
        edits, end, cost = repaired(part, last, tuple(edge["ends"]))
        cost -= edge["ends"][end]
        if tuple(edge["ends"]) == ENDS:  # the conversation ends here: any message behind it would change these prices
            edits, cost = edits + INSERT * (ENDS[end] // INSERT_COST), cost + ENDS[end]
        said, at = [], start
        for edit in edits:
            if edit in (INSERT, REROLE):
                last = FOLLOWING[last]
            if edit == INSERT:
                said.append({"role": ROLES[last], "key": None, "key2": None})
                continue
            if edit != DELETE:
                last = symbols[at] & 3 if edit == KEEP else last
                said.append({"role": roles[at] if edit == KEEP else ROLES[last], "key": keys[at][0], "key2": keys[at][1]})
            at += 1
        faults = [x >> 2 for x in part]
        spoken = ([] if edge["before"] is None else [edge["before"]]) + [x & 3 for x in part]
        illegal = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(spoken, spoken[1:]))
        out.append((edits, cost, *(faults.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)), illegal, said))
    columns = list(zip(*out))
    first = pa.array(starts[:-1])
    return pa.table({
        "conversation": table["conversation"].take(first), "first": table["place"].take(first), "edits": pa.array(columns[0], pa.string()),
        **{name: pa.array(columns[k], pa.int64()) for k, name in enumerate(("cost", "blank", "duplicate", "truncated", "illegal"), 1)},
        "said": pa.array(columns[6], pa.list_(_SAID)),
    })


def _keys(messages: DataFrame) -> dict[str, Column]:
    """Two hashes that tell a conversation's role and text from all others."""
    parts = [F.col("conversation").isNull(), "conversation", "role", "text"]
    return {"key": F.xxhash64(*parts), "key2": F.xxhash64(F.lit(1), *parts)}


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> Repair:
    """Repair every conversation of a table of messages.

    Messages are taken by ``turn``, nulls first, and messages of one turn by role
    and text.  A null role or text counts as one space, and null conversation ids
    are one conversation.  A role is told by its first letter.  A message is
    blank if it has no text but white space, a duplicate if the conversation had
    its role and text before, and truncated if its last character isn't a full
    stop, exclamation or question mark; only the first of these faults counts.
    Blank and duplicate messages are always deleted.

    ``messages`` has the conversation id, ``place`` (ascending in a conversation),
    ``role`` and ``text``.  ``report`` has for each conversation in the table
    ``gaps`` (turn numbers left out between its first and last), the number of
    ``blank``, ``duplicate`` and ``truncated`` messages and of neighbouring
    messages with ``illegal`` roles, the ``cost`` of the repair, and ``audit``,
    the letters of its edits: Keep, Rerole, Delete and Insert.  An empty table
    gives empty results.
    """
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                           F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    kind = rows.schema["conversation"].dataType.simpleString()
    keyed = rows.withColumns(_keys(rows))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    order = ["conversation", "turn", "role", "opening", "key", "key2"]
    light = keyed.select("conversation", "turn", "role", F.left("text", F.lit(32)).alias("opening"), "key", "key2", ending.alias("ending"))
    ordered = stored(light.repartitionByRange(*order).sortWithinPartitions(*order).drop("opening")
                     .withColumn("place", F.monotonically_increasing_id()), "messages")

    firsts = ordered.groupBy("key", "key2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    heads = ordered.groupBy("conversation").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("opens"))
    fault = (F.when(F.col("ending") == "", BLANK).when(F.col("new").isNull(), DUPLICATE)
             .when(~F.col("ending").isin(".", "!", "?"), TRUNCATED).otherwise(0))
    initial = F.left("role", F.lit(1))
    code = F.coalesce(*(F.when(initial == letter, number) for letter, number in INITIALS.items()), F.lit(0))
    coded = stored(ordered.join(firsts, "place", "left").join(heads, "place", "left").select(
        "conversation", "place", "role", "key", "key2", (code + 4 * fault).alias("symbol"), F.col("opens").isNotNull().alias("opens"),
        F.shiftright("place", BLOCK_BITS).alias("block")), "coded")

    edges = coded.groupBy("block").applyInArrow(
        _edge_blocks, f"conversation {kind}, block bigint, first bigint, role int, costs array<int>, order array<int>")
    joined = edges.groupBy("conversation").applyInArrow(
        _join_blocks, "block bigint, first bigint, last int, before int, ends array<bigint>")
    edited = stored(coded.groupBy("block").cogroup(joined.groupBy("block")).applyInArrow(
        _repair_block, f"conversation {kind}, first bigint, edits string, cost bigint, blank bigint, duplicate bigint, truncated bigint, "
        "illegal bigint, said array<struct<role: string, key: bigint, key2: bigint>>"), "edits")

    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    parts = F.array_sort(F.collect_list(F.struct("first", "edits")))  # one part for each block
    audit = F.array_join(F.transform(parts, lambda x: x["edits"]), "").alias("audit")
    span = F.max("turn").cast("bigint") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = ordered.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    totals = edited.groupBy("conversation").agg(*counts, audit)
    report = turns.join(totals, turns["conversation"].eqNullSafe(totals["conversation"])).select(
        turns["conversation"].alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    texts = keyed.groupBy("key", "key2").agg(F.min("text").alias("text"))
    said = edited.select("conversation", "first", F.posexplode("said").alias("at", "said")).select("conversation", "first", "at", "said.*")
    whole = said.join(texts, ["key", "key2"], "left").select(
        F.col("conversation").alias(conversation), F.struct("first", "at").alias("place"), "role", F.coalesce("text", F.lit("")).alias("text"))
    return Repair(whole, report)


def digests(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of every conversation as lines of ``role:text``, in lower-case hexadecimal digits (``sha256``).

    Takes the messages of :func:`repair_conversations`.  One digest runs over a
    conversation's messages in order, so they pass through one task, but it holds only a batch of them.
    """
    kind = messages.schema[conversation].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, current = [], [], None
        for batch in batches:
            for name, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or name != ids[-1]:
                    if current:
                        found.append(current.hexdigest())
                    ids.append(name)
                    current = hashlib.sha256(f"{role}:{text}".encode())
                else:
                    current.update(f"\n{role}:{text}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], batch.schema.field(0).type), pa.array(found)], names)
                ids, found = ids[-1:], []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array([current.hexdigest()])], names)

    names = [conversation, "sha256"]
    placed = messages.repartition(conversation).sortWithinPartitions(conversation, "place")
    return placed.select(conversation, "role", "text").mapInArrow(run, f"`{conversation}` {kind}, sha256 string")
