"""Finding faults in conversations and repairing their structure with the cheapest edits.

Each conversation becomes a signature, one character per turn for its role and
what is wrong with it. Signatures that end alike share the nodes of that end in
an automaton built from the end. The cheapest way to a well-formed
conversation is worked out once per node and state of the grammar, across all
conversations, and every conversation reads its edits off the nodes it passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.common import import_on_workers, saved, small

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3  # of a truncated turn that stays
# An optional system turn, then user and assistant by turns; or nothing at all. Which state a role leads to:
GRAMMAR = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
WELL_FORMED = ("start", "answered")
NAMES = {"u": "user", "a": "assistant"}  # roles that edits may give
MUST_GO = "-"  # in signatures, a blank or duplicate turn
OTHER_ROLE = "o"

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
BROADCAST_SIGNATURES = 20_000


class Way(NamedTuple):
    """The cheapest way to the end from a node and a state: what it costs, its first edit and the state that leads to."""

    cost: float
    edit: str
    state: str


def _node(ways: dict[str, list[Way]]) -> dict[str, Way]:
    """The best way for each state, where turns may be inserted first. Equally cheap ones never begin with the same edit."""
    best = {state: min(found, default=Way(float("inf"), "", "")) for state, found in ways.items()}
    for _ in NAMES:  # inserting a whole exchange leads nowhere new
        for state, roles in GRAMMAR.items():
            for to in (to for role, to in roles.items() if role in NAMES):
                best[state] = min(best[state], Way(best[to].cost + COSTS[INSERT], INSERT, to))
    return best


def _earlier(turn: str, after: dict[str, Way]) -> dict[str, Way]:
    """The node of a turn that is followed by ``after``."""
    stays = TRUNCATED_COST * turn.isupper()
    ways = {}
    for state, roles in GRAMMAR.items():
        ways[state] = [Way(after[state].cost + COSTS[DELETE], DELETE, state)]
        if turn != MUST_GO:
            ways[state] += [Way(after[to].cost + COSTS[REROLE] + stays, REROLE, to) for role, to in roles.items() if role in NAMES]
            ways[state] += [Way(after[to].cost + COSTS[KEEP] + stays, KEEP, to) for role, to in roles.items() if role == turn.lower()]
    return _node(ways)


class SuffixAutomaton:
    """Repairs signatures that come reversed and in order.

    A signature then shares its end with the one before or with none so far, so
    only the nodes of one path are held, however many signatures there are.
    """

    def __init__(self) -> None:
        self.path = ""
        self.nodes = [_node({state: [Way(0, "", "")] if state in WELL_FORMED else [] for state in GRAMMAR})]

    def repair(self, reversed_signature: str) -> tuple[int, str, list[dict]]:
        """The cost, the edits and the turns that result: the place of each in the original, if any, and its new role, if any.

        Of equally cheap edits, those that sort first.
        """
        shared = next((i for i, (a, b) in enumerate(zip(self.path, reversed_signature)) if a != b), min(len(self.path), len(reversed_signature)))
        del self.nodes[shared + 1 :]
        for turn in reversed_signature[shared:]:
            self.nodes.append(_earlier(turn, self.nodes[-1]))
        self.path = reversed_signature
        left, state, edits, turns = len(reversed_signature), "start", [], []
        while edit := self.nodes[left][state].edit:
            edits.append(edit)
            following = self.nodes[left][state].state
            source = None if edit == INSERT else len(reversed_signature) - left
            if edit != DELETE:
                role = None if edit == KEEP else next(NAMES[r] for r, to in GRAMMAR[state].items() if to == following and r in NAMES)
                turns.append({"source": source, "role": role})
            left, state = left - (edit != INSERT), following
        return int(self.nodes[-1]["start"].cost), "".join(edits), turns


REPAIRS = "signature string, cost long, audit string, repaired array<struct<source: int, role: string>>"


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """The repair of each distinct value of the column ``signature``, which is split by how signatures end."""
    import_on_workers(signatures.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(REPAIRS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        for batch in batches:
            found = [(end[::-1], *automaton.repair(end)) for end in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema) if found else pa.RecordBatch.from_pylist([], schema)

    ends = signatures.select(F.reverse("signature").alias("end")).distinct()
    return ends.repartitionByRange("end").sortWithinPartitions("end").mapInArrow(run, REPAIRS)


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first fault of each."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    nth = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    fault = F.when(trimmed == "", "blank").when(nth > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` (role and text
    as in an earlier turn) and ``truncated`` (no sentence end) count turns by
    their first fault, and ``illegal`` pairs of neighbours other than system-user,
    user-assistant and assistant-user. ``audit`` lists the edits in order: ``K``
    keeps a turn, ``D`` deletes it (blank and duplicate ones always go), ``R`` makes it a user's or
    assistant's, ``I`` inserts an empty turn. ``cost`` is the least for which the roles
    become an optional system turn and one or more exchanges, or nothing. ``turns`` holds the result.

    Turns without a number come first; of equal numbers, the role and then the
    text that sort first. A null text counts as empty, a null role as one of no
    known name, and turns without an id as one conversation. A conversation is gathered in one row.
    """
    named = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    rows = _faults(named.repartition("conv")).groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("t"))
    numbers = F.filter("t.turn", lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    count = lambda fault: F.size(F.filter("t.fault", lambda f: f == fault)).cast("long").alias(fault)
    initials = F.transform("t.role", _initial)
    pairs = F.zip_with(F.slice(initials, 1, F.size("t") - 1), F.slice(initials, 2, F.size("t")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal")

    def character(turn: Column) -> Column:
        initial = _initial(turn["role"])
        role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
        return F.when(turn["fault"].isin("blank", "duplicate"), MUST_GO).when(turn["fault"] == "truncated", F.upper(role)).otherwise(role)

    judged = saved(rows.select("conv", "t", gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), illegal, F.array_join(F.transform("t", character), "").alias("signature")))
    repairs = small(saved(cheapest_repairs(judged)), BROADCAST_SIGNATURES)
    result = F.transform("repaired", lambda r: F.struct(
        F.coalesce(r["role"], F.get("t", r["source"])["role"]).alias("role"), F.coalesce(F.get("t", r["source"])["text"], F.lit("")).alias("text")))
    return judged.join(repairs, "signature").select(
        F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", result.alias("turns"))
