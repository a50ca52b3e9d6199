"""Conversation repair against a search over all ways, on chat turns made up here."""

import hashlib
import heapq
import random

from pedalcube.llm.conversation_repair import plan_repairs, repaired_turns, text_digests

SPACE = " \t\n\v\f\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns):
    """Faults and the cheapest repair of ``(turn, role, text)`` rows, by trying edits in order of cost."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda row: (row[0] is not None, row))
    faults, seen = [], set()
    for _, role, text in turns:
        left = text.strip(SPACE)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(ways)
        if i == len(turns) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
            return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
        if (i, last) in done:
            continue
        done.add((i, last))
        role = {"u": "user", "a": "assistant"}
        for side in set(NEXT[last]) & set("ua"):
            heapq.heappush(ways, (cost + 5, audit + "I", i, side, (*lines, f"{role[side]}:")))
        if i < len(turns):
            _, name, text = turns[i]
            heapq.heappush(ways, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                stays = cost + 5 * (faults[i] == "truncated")
                if name and name[0] in NEXT[last]:
                    heapq.heappush(ways, (stays, audit + "K", i + 1, name[0], (*lines, f"{name}:{text}")))
                for side in set(NEXT[last]) & set("ua"):
                    heapq.heappush(ways, (stays + 1, audit + "R", i + 1, side, (*lines, f"{role[side]}:{text}")))


def repaired(spark, conversations):
    turns = [(conv, turn, role, text, "x") for conv, rows in conversations.items() for turn, role, text in rows]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    plans = plan_repairs(table)
    digests = dict(map(tuple, text_digests(repaired_turns(table, plans)).collect()))
    return {row[0]: (*row[1:], digests.get(row[0])) for row in plans.collect()}


def test_repairs_equal_a_search_over_all_ways(spark):
    pick = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None, ""], ["Yes.", "No!", "Why?\n", "so it", "", " \t", None, "é. ", "Fine.", "Go on."]
    turn = lambda: (pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"{pick.random()}.")
    conversations = {i: [turn() for _ in range(pick.randint(1, 9))] for i in range(400)}
    conversations[400] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(5000)]
    conversations[401] = [(0, "user", "Hi.")] * 3000
    assert repaired(spark, conversations) == {conv: searched(rows) for conv, rows in conversations.items()}


def test_repaired_turns(spark):
    # Made-up turns: the system turn has no partner, the answer is given to the user.
    table = spark.createDataFrame([("c", 1, "system", "Be kind."), ("c", 2, "user", "Hi."), ("c", 3, "user", "Hello.")], "conv_id string, turn int, role string, text string")
    turns = repaired_turns(table, plan_repairs(table)).collect()
    assert list(map(tuple, turns)) == [("c", 0, "K", "system", "Be kind."), ("c", 1, "K", "user", "Hi."), ("c", 2, "R", "assistant", "Hello.")]


def test_no_conversations(spark):
    assert repaired(spark, {}) == {}
