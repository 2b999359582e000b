"""Repaired conversations against a search over all edits, on small made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from stockledger.llm import turnrepair
from stockledger.llm.turnrepair import repair_turns, search


def cheapest(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and audit by trying every edit at every place (faults: 0 none, 1 must go, 2 cut off)."""
    @lru_cache(None)
    def rest(at: int, roles: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []
        steps = [(5, "I", at, roles + r, inserted + 1) for r in "ua" if inserted < 2]
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", at + 1, roles, 0))
            if fault != 1:
                steps.append((5 * (fault == 2), "K", at + 1, roles + role, 0))
                steps += [(1 + 5 * (fault == 2), "R", at + 1, roles + r, 0) for r in "ua"]
        for cost, edit, to, then, n in steps:
            if re.fullmatch("s?(ua)*u?", then):
                more, audit = rest(to, {"u": "u", "a": "ua"}.get(then[-1:], then), n)  # what came earlier no longer matters
                found.append((cost + more, edit + audit))
        return min(found, default=(10**6, ""))
    return rest(0, "", 0)


def test_edits_are_the_cheapest():
    pick = random.Random(5)
    for _ in range(600):
        turns = [(pick.choice("uuaasx"), pick.choice([0, 0, 0, 1, 2])) for _ in range(pick.randint(0, 9))]
        assert search(turns)[0] == cheapest(tuple(turns)), turns


def _chat(pick: random.Random, size: int) -> list[tuple]:
    """Made-up turns with odd roles, missing numbers, repeats, blanks and cut-off texts."""
    texts = ["Hello there.", "How are you?", "Fine!", "And the", " \n", None, "Well. \t", "Is it"]
    return [(pick.choice([None, *range(size)]), pick.choice(["user", "assistant", "system", None, "tool"]), pick.choice(texts)) for _ in range(size)]


def _expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in rows]
    numbers = {t for t, *_ in rows if t is not None}
    cost, audit = cheapest(tuple((r, {"": 0, "truncated": 2}.get(f, 1)) for r, f in zip(roles, faults, strict=True)))
    lines, rest = [], iter(rows)
    for edit in audit:
        _, role, text = ("", "", "") if edit == "I" else next(rest)
        if edit != "D":
            turn = "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role if edit == 'K' else turn}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)), cost, audit, lines)


def test_conversations_of_any_length(spark):
    pick = random.Random(8)
    chats = {k: _chat(pick, pick.choice([1, 3, 6, 10, 40])) for k in range(120)}
    chats[500] = [(k, ("user", "assistant")[k % 2], f"Part {k}.") for k in range(300) if k % 50]
    rows = [(k, *row, "clash") for k, chat in chats.items() for row in chat]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    want = {k: _expected(chat) for k, chat in chats.items()}
    found = {r.conv_id: r for r in repair_turns(turns).collect()}
    assert {k: (*r[1:8], [f"{t.role}:{t.text}" for t in r.repaired]) for k, r in found.items()} == want
    digests = {r.conv_id: r.repaired for r in repair_turns(turns, digest=True).collect()}
    assert digests == {k: hashlib.sha256("\n".join(w[-1]).encode()).hexdigest() for k, w in want.items()}
    assert repair_turns(turns.filter("conv_id < 0")).count() == 0


def test_chunks_do_not_change_a_repair(monkeypatch):
    pick = random.Random(9)
    for size in (1, 2, 5):
        monkeypatch.setattr(turnrepair, "CHUNK", size)
        for _ in range(60):
            chat = sorted(((t, r or " ", x or " ") for t, r, x in _chat(pick, 8)), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
            seen: set = set()
            again = [(r, x) in seen or seen.add((r, x)) or False for _, r, x in chat]
            rows = [(*row, a) for row, a in zip(chat, again, strict=True)]
            for digest in (False, True):
                got = turnrepair._repair(iter(rows), digest)
                lines = _expected(chat)[-1]
                assert got[:7] == _expected(chat)[:7]
                assert got[7] == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if digest else
                                  [dict(zip(("role", "text"), line.split(":", 1), strict=True)) for line in lines])
