"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np

from eventide.llm.conversations import cheapest_edits, repair_reports, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def _brute_force(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits, then the alphabetically least, by trying all with up to two added turns in a row."""
    best = (10 ** 9, "")
    gaps = ["", "u", "a", "ua", "au"]
    for added in itertools.product(gaps, repeat=len(initials) + 1):
        if 3 * sum(map(len, added)) > best[0]:
            continue
        for edits in itertools.product("DKua", repeat=len(initials)):
            cost, roles, letters = 0, "", ""
            for extra, edit, initial, fault in itertools.zip_longest(added, edits, initials, faults):
                cost += 3 * len(extra)
                roles += extra
                letters += "I" * len(extra)
                if edit is None:
                    continue
                if fault == "x" and edit != "D":
                    cost = 10 ** 9
                cost += 4 if edit == "D" else (3 if fault == "t" else 0) + (0 if edit == "K" else 3)
                roles += "" if edit == "D" else initial if edit == "K" else edit
                letters += edit if edit in "DK" else "R"
            if SOUND.fullmatch(roles):
                best = min(best, (cost, letters))
    return best


def test_edits_equal_brute_force():
    rng = np.random.default_rng(12)
    cases = [("", ""), ("s", "."), ("?", "x")]
    cases += [("".join(rng.choice(list("sua?"), n)), "".join(rng.choice(list("...tx"), n)))
              for n in (1, 2, 3, 4) for _ in range(12)]
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == _brute_force(initials, faults), (initials, faults)


def test_long_conversation_keeps_sound_turns():
    initials = "s" + "ua" * 40_000
    assert cheapest_edits(initials, "." * len(initials)) == (0, "K" * len(initials))


ROWS = [
    (1, None, "system", "Be kind."), (1, 0, "user", "Hello"), (1, 0, "user", "Hello"), (1, 3, None, "Good."), (1, 4, "user", None),
    (2, 0, "assistant", "Fine."), (None, 0, "user", "Why?"), (None, 1, "assistant", "So.\n"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "'x' AS kind", "1 AS digest").repartition(3)
    known = spark.createDataFrame([(1,), (1,), (7,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(turns, known).collect()}
    assert found == {
        1: (2, 1, 1, 1, 3, 14, "KKDRD", _sha("system:Be kind.\nuser:Hello\nassistant:Good.")),
        2: (0, 0, 0, 0, 0, 3, "IK", _sha("user:\nassistant:Fine.")),
        None: (0, 0, 0, 0, 0, 0, "KK", _sha("user:Why?\nassistant:So.\n")),
        7: (0, 0, 0, 0, 0, 0, "", _sha("")),
    }
    rows = sorted(tuple(r) for r in repaired_turns(turns).where("conv_id = 2").collect())
    assert rows == [(2, 1, "I", "user", ""), (2, 2, "K", "assistant", "Fine.")]
    assert repair_reports(turns.limit(0)).count() == 0
