"""Conversation repair against the cheapest path over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from chronostar.llm import turn_repair as R


def plain(turns):
    """Report of one conversation by a search that keeps the cheapest, alphabetically first edits."""
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in order:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(order) and last in ("", "a"):
            break
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        speaker = {"u": "user", "a": "assistant"}[follows[-1]]
        heapq.heappush(heap, (cost + 2, audit + "I", i, follows[-1], (*out, speaker + ":")))
        if i < len(order):
            _, role, text = order[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, follows[-1], (*out, f"{speaker}:{text}")))
                if role[:1] and role[:1] in follows:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
    known = [t[0] for t in order if t[0] is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(order, order[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(rng.choice([None, i, i, i, i // 2, i + 3]), rng.choice([roles[i % 2], rng.choice(roles)]), rng.choice([f"Turn {i}.", f"Turn {i}.", "Same!", "same? ", "", " \n", f"cut {i}", "é.\x0b"])) for i in range(n)]


@pytest.mark.parametrize("bits", [R.BLOCK_BITS, 1])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(R, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    found = {i: made_up(rng, rng.randint(1, 12)) for i in range(150)} | {None: made_up(rng, 5), 500: made_up(rng, 300), 501: [(3, "user", "x" * 50_000 + ".")] * 40}
    rows = [(i, *t, "other") for i, turns in found.items() for t in turns]
    rng.shuffle(rows)
    report = R.repair_report(R.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string"))).collect()
    assert len(report) == len(found)
    for r in report:
        assert tuple(r)[1:] == plain(found[r.conv_id]), r.conv_id


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "cut"), (1, 2, "user", None), (1, 3, None, "What?")]
    found = R.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    said = [turn for r in found for turn in [*((role, "") for role in r.inserted), (r.new_role, r.text)] if turn[0]]
    assert [role for role, _ in said] == ["user", "assistant"] * (len(said) // 2) and ("assistant", "Hello.") in said


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert R.repair_report(R.repair_turns(none)).collect() == []
