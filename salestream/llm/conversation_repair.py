"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A conversation's turns become a signature with one letter for the role and fault of each. The
signatures of all conversations form an automaton that shares equal endings. What the rest of a
conversation costs is worked out once for each of its nodes and state of the grammar, from the end.

Turns are ordered by turn number, nulls first, then by role and digest. Null roles and texts count
as one space. A repaired conversation is empty, or turns of user and assistant in pairs with at
most one system turn before them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salestream.llm.staging import staged

SPACE = " \t\n\r\x0b\x0c"
DELETE, INSERT, RENAME, CUT_SHORT = 4, 3, 3, 3
# States of the grammar: nothing yet, then the last role. Each maps roles that may follow to the next state.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
EXPECTED = ["u", "u", "a", "u"]
ROLES = {"u": "user", "a": "assistant"}
# The cost of an ending without turns, and the first edit of the cheapest way, for each state.
END = ((0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))
Node = tuple[tuple[int, ...], tuple[str, ...]]


def conversation() -> Column:
    """A key that is never null."""
    return F.coalesce(F.col("conv_id").cast("string"), F.lit(" "))


def plain_turns(turns: DataFrame) -> DataFrame:
    """(conversation, conv_id, turn, role, text, digest), without nulls in roles and texts."""
    role, text = (F.coalesce(F.col(x), F.lit(" ")) for x in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return turns.select(conversation().alias("conversation"), "conv_id", "turn", role.alias("role"), text.alias("text"),
                        digest.alias("digest"))


def judge_turns(turns: DataFrame) -> DataFrame:
    """Every turn's place from 1 on in its conversation, its first fault and its letter; texts stay behind.

    Faults: blank, duplicate (role and text stood earlier in the conversation) and truncated (the
    last character that is not white space ends no sentence). The letter is x for a turn that has
    to go, else the role's initial (o for other roles), a capital if the turn is truncated.
    """
    dense = F.rtrim(F.col("text"), F.lit(SPACE))
    small = turns.select("conversation", "conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), "role",
                         (dense == "").alias("blank"), (~F.right(dense, F.lit(1)).isin(*".!?")).alias("open"))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    own = Window.partitionBy("conversation").orderBy(*order)
    again = F.row_number().over(Window.partitionBy("conversation", "digest").orderBy(*order)) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated")
    initial = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "x").otherwise(initial))
    pair = F.concat(F.lag("initial").over(own), "initial")
    return small.withColumn("fault", fault).select(
        "conversation", "conv_id", "turn", "digest", "fault", letter.alias("letter"), F.row_number().over(own).alias("place"),
        (~F.coalesce(F.lag("turn").over(own) == F.col("turn"), F.lit(False)) & F.col("turn").isNotNull()).alias("new_turn"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def signatures(judged: DataFrame) -> DataFrame:
    """One row for each conversation: its counts, and its signature with one byte for each turn."""
    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))
    faults = [F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return judged.groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *faults,
        F.count_if("illegal").alias("illegal"), F.array_join(letters["letter"], "").alias("signature"))


def node_before(letter: str, rest: Node) -> Node:
    """The automaton's node for a turn ``letter`` with ``rest`` behind it.

    For each state of the grammar it has the least cost to the end and the first edit on the way. Of
    several ways the one whose edits are least in ASCII order counts; since an edit settles the next
    state, choosing the least letter at every node gives that way.
    """
    costs, role, cut_short = rest[0], letter.lower(), CUT_SHORT * letter.isupper()
    ways = []
    for state, follows in enumerate(FOLLOWS):
        own = {"D": DELETE + costs[state]}
        if letter != "x":
            own["R"] = RENAME + cut_short + costs[follows[EXPECTED[state]]]
            if role in follows:
                own["K"] = cut_short + costs[follows[role]]
        ways.append(own)
    least = [min(own.values()) for own in ways]
    after = [follows[EXPECTED[state]] for state, follows in enumerate(FOLLOWS)]
    for _ in range(2):  # more than two turns inserted in a row never pay
        least = [min(cost, INSERT + least[after[state]]) for state, cost in enumerate(least)]
    for state, own in enumerate(ways):
        own["I"] = INSERT + least[after[state]]
    return tuple(least), tuple(min(x for x, cost in own.items() if cost == least[state]) for state, own in enumerate(ways))


def edits(signature: str, nodes: list[Node]) -> tuple[str, list[dict]]:
    """The audit from the start of a signature on, and the turns left: their places and new roles, null for none."""
    state, place, audit, left = START, 0, [], []
    while edit := nodes[len(signature) - place][1][state]:
        audit.append(edit)
        role = signature[place].lower() if edit == "K" else EXPECTED[state]
        place += edit != "I"
        if edit != "D":
            left.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[role]})
            state = FOLLOWS[state][role]
    return "".join(audit), left


def solve(signed: DataFrame) -> DataFrame:
    """``signed`` with cost, audit (initials of Delete, Insert, Keep, Rerole) and repair, the turns left.

    Signatures are sorted from their last letter on, so those with a common ending follow each other
    and a task holds only the nodes of one signature: where the next one has the same ending, its nodes stay.
    Equal signatures are spread over tasks by conversation.
    """
    schema = StructType(signed.schema.fields + StructType.fromDDL(
        "cost bigint, audit string, repair array<struct<place: int, role: string>>").fields)
    kind = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, nodes = "", [END]
        found = (0, "", [])
        for part in parts:
            results = []
            for signature in part.column("signature").to_pylist():
                reverse = signature[::-1]
                if reverse != ending:
                    del nodes[len(os.path.commonprefix([reverse, ending])) + 1:]
                    for letter in reverse[len(nodes) - 1:]:
                        nodes.append(node_before(letter, nodes[-1]))
                    ending, found = reverse, (nodes[-1][0][START], *edits(signature, nodes))
                results.append(found)
            costs, audits, repairs = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                                              pa.array(repairs, kind)], names=schema.names)

    ordered = signed.repartitionByRange(F.reverse("signature"), "conversation").sortWithinPartitions(F.reverse("signature"))
    return ordered.mapInArrow(batches, schema)


def repaired_turns(turns: DataFrame, judged: DataFrame, solved: DataFrame) -> DataFrame:
    """(conversation, position, role, text): the repaired conversations; inserted turns have empty texts.

    A turn that stays is the first with its digest, so its text is found by that.
    """
    left = solved.select("conversation", F.posexplode("repair").alias("position", "turn")).select(
        "conversation", "position", "turn.place", F.col("turn.role").alias("new_role"))
    known = left.join(judged.select("conversation", "place", "digest"), ["conversation", "place"], "left")
    texts = turns.groupBy("conversation", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    return known.join(texts, ["conversation", "digest"], "left").select(
        "conversation", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conversation, repaired_sha256) over lines ``role:text``; turns run past one by one, however many there are."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, sha256()
        for part in parts:
            done = []
            for name, role, text in zip(*(part.column(x).to_pylist() for x in ("conversation", "role", "text"))):
                line = f"{role}:{text}".encode()
                if name == own:
                    digest.update(b"\n" + line)
                    continue
                if own is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = name, sha256(line)
            yield from results(done)
        if own is not None:
            yield from results([(own, digest.hexdigest())])

    def results(done: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*done)], names=["conversation", "repaired_sha256"])

    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "position")
    return ordered.mapInArrow(batches, "conversation string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on every conversation in ``turns`` (conv_id, turn, role, text), and the repaired turns.

    Report: conversation, conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other), signature, cost, audit, repair.
    """
    plain = plain_turns(turns)
    judged = staged(judge_turns(plain), "judged-turns")
    solved = staged(solve(signatures(judged)), "repairs")
    return solved, repaired_turns(plain, judged, solved)


def repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """One row for each conv_id in ``expected``, also for those without turns: counts, cost, audit, repaired_sha256."""
    solved, repaired = repair_conversations(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = expected.select("conv_id", conversation().alias("conversation")).distinct()
    joined = every.join(solved.drop("conv_id"), "conversation", "left").join(
        conversation_digests(repaired), "conversation", "left")
    return joined.select("conv_id", *(F.coalesce(x, F.lit(0)).alias(x) for x in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
