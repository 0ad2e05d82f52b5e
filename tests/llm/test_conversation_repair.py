import heapq
import itertools
import os
import re
from hashlib import sha256

import pytest

from salestream.llm.conversation_repair import END, edits, node_before, repair_conversations, repair_report


def cheapest(turns):
    """(cost, audit, lines) of turns (role, text, fault), by a search over all edits, cheapest and least first."""
    waiting = [(0, "", 0, "", ())]
    while waiting:
        cost, audit, place, roles, lines = heapq.heappop(waiting)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        ways = [("I", 3, place, new, "") for new in ("user", "assistant")]
        if place < len(turns):
            role, text, fault = turns[place]
            ways.append(("D", 4, place + 1, None, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += [("K", more, place + 1, role, text), *(("R", 3 + more, place + 1, x, text) for x in ("user", "assistant"))]
        for edit, more, after, role, text in ways:
            now = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", now) and cost + more <= 4 * len(turns):
                heapq.heappush(waiting, (cost + more, audit + edit, after, now, lines if role is None else (*lines, f"{role}:{text}")))


def plain_report(turns):
    """The report on one conversation's turns (turn, role, text), with null as one space."""
    seen, judged = set(), []
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, lines = cheapest(judged)
    faults = [sum(x[2] == fault for x in judged) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def check(turns, expected=None):
    own = {}
    for r in turns.collect():
        role, text = (" " if x is None else x for x in (r.role, r.text))
        key = sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
        own.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, role, key, r.turn, text))
    for r in (expected or turns).collect():
        own.setdefault(r.conv_id, [])
    want = {c: plain_report([(x[4], x[2], x[5]) for x in sorted(rows, key=lambda x: x[:4])]) for c, rows in own.items()}
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, expected or turns).collect()}
    assert got == want


def test_repairs_equal_those_of_a_search(spark, small_dir):
    """Stored conversations, and with every third turn missing."""
    turns = spark.read.parquet(os.path.join(small_dir, "conversations.parquet"))
    check(turns)
    check(turns.where("(conv_id + turn * 7) % 3 > 0"), turns)


def test_odd_turns(spark):
    """Turns made up for the test: nulls, other roles, repeats, blank and cut texts, and a conversation that is all faults."""
    rows = [(1, None, "user", "Hi."), (1, 1, None, "What?"), (1, 1, "assistant", None), (1, 5, "tool", "Fine"), (2, 1, "system", "Be kind."),
            (3, 1, "user", " \n"), (3, 2, "user", ""), (None, 1, "user", "Who?"), (None, 2, "user", "Who?"), (None, 2, "", "Me!"),
            (4, 3, "assistant", "So."), (4, 3, "assistant", "So."), (4, 9, "system", "Late."), (4, 10, "user", "No…"), (4, 11, "user", "é!\t")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    check(turns)
    assert repair_report(turns.limit(0), turns).where("cost = 0 AND audit = ''").count() == 5
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(5))
def test_every_short_signature(length):
    faults = {"x": ("user", "blank"), "s": ("system", None), "S": ("system", "truncated"), "u": ("user", None),
              "A": ("assistant", "truncated"), "a": ("assistant", None), "o": ("tool", None)}
    for signature in itertools.product(faults, repeat=length):
        nodes = [END]
        for letter in reversed(signature):
            nodes.append(node_before(letter, nodes[-1]))
        cost, audit, lines = cheapest([(faults[x][0], "t", faults[x][1]) for x in signature])
        got, left = edits("".join(signature), nodes)
        assert (nodes[-1][0][0], got, len(left)) == (cost, audit, len(lines))


def test_a_long_conversation(spark):
    """Made up for the test: two users who never get an answer."""
    turns = spark.range(3000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '?') AS text")
    report, repaired = repair_conversations(turns)
    row = report.first()
    assert (row.cost, len(row.audit), row.illegal) == (4500, 3000, 2999)
    assert repaired.count() == 3000
