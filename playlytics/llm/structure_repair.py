"""Repair of conversations whose turns were lost, doubled, cut short or given to the wrong speaker.

A good conversation is an optional system turn, then user and assistant in turn, the
assistant last; an empty one is good too. The cheapest edits that lead there are
found by iterative deepening A*: a depth-first search tries edits in the order of
their letters, within a bound on the cost that grows until a path is accepted. What
can't be saved however the search goes on (turns that must be deleted, truncated
turns) is the estimate of the cost ahead, and a table keeps for each state the
largest budget that proved too small. The first path accepted is the answer.

A turn is one letter here, whatever its text. Long conversations are searched in
sections from the last to the first, so that the table stays small: what each
section costs from each state is the price of ending the section before it there.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.turns import CONTENT, ordered_turns
from playlytics.session import work_dir

SECTION = 32
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a turn must have after each state, and the state that it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
END = {START: 0, ASSISTANT: 0}
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
GOOD_PAIRS = {"su", "ua", "au"}
SPACES = r"\x20\x09-\x0D"


def _after_keeping(state: int, initial: str) -> int | None:
    """The state that a turn leads to as it is, or None where it can't stand."""
    if initial == "s" and state == START:
        return SYSTEM
    role, following = NEXT[state]
    return following if initial == role[0] else None


def cheapest_edits(initials: str, faults: str, start: int = START, ends: dict[int, int] = END, insert_last: bool = True):
    """``(cost, edits, end state)`` for a list of turns, given by the first letter of their roles and by their faults.

    Edits are D (delete, 3), I (insert an empty turn, 2), K (keep) and R (give the
    turn to the other speaker, 2). Blank and duplicate turns can only be deleted,
    and a truncated turn that stays costs 1. ``ends`` has the states in which the
    turns may end and what each of them costs; turns after the last are only
    inserted if ``insert_last``. Of equally cheap lists of edits the first in order wins.
    """
    count = len(initials)
    ahead = [min(ends.values())] * (count + 1)
    for i in range(count - 1, -1, -1):
        ahead[i] = ahead[i + 1] + {BLANK: 3, DUPLICATE: 3, TRUNCATED: 1, SOUND: 0}[faults[i]]
    too_small: dict[tuple[int, int], int] = {}

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < count:
            yield "D", i + 1, state, 3
        if i < count or insert_last:
            yield "I", i, NEXT[state][1], 2
        if i < count and faults[i] not in (BLANK, DUPLICATE):
            extra = int(faults[i] == TRUNCATED)
            kept = _after_keeping(state, initials[i])
            if kept is not None:
                yield "K", i + 1, kept, extra
            yield "R", i + 1, NEXT[state][1], 2 + extra

    budget = ahead[0]
    while True:
        path, open_ = [], [(0, start, budget, edits(0, start))]
        while open_:
            i, state, left, untried = open_[-1]
            if i == count and ends.get(state, left + 1) <= left:
                return budget, "".join(path), state
            for letter, following, to, cost in untried:
                rest = left - cost
                if rest >= ahead[following] and rest > too_small.get((following, to), -1):
                    path.append(letter)
                    open_.append((following, to, rest, edits(following, to)))
                    break
            else:
                too_small[i, state] = left
                open_.pop()
                del path[-1:]
        budget += 1


def repair(initials: str, faults: str, section: int = SECTION) -> tuple[int, str]:
    """Cost and edits for a whole conversation."""
    found = {state: cheapest_edits("", "", state) for state in NEXT}
    sections = [found]
    for at in range((len(initials) - 1) // section * section, -1, -section):
        ends = {state: cost for state, (cost, _, _) in found.items()}
        own = initials[at : at + section], faults[at : at + section]
        found = {state: cheapest_edits(*own, state, ends, False) for state in (NEXT if at else (START,))}
        sections.append(found)
    cost, state, path = found[START][0], START, []
    for found in reversed(sections):
        _, edits, state = found[state]
        path.append(edits)
    return cost, "".join(path)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = list(zip(batch["initials"].to_pylist(), batch["faults"].to_pylist(), strict=True))
        found = [repair(*line) for line in lines]
        illegal = [sum(a + b not in GOOD_PAIRS for a, b in zip(i, i[1:])) for i, _ in lines]
        counts = [[faults.count(fault) for _, faults in lines] for fault in (BLANK, DUPLICATE, TRUNCATED)]
        numbers = [*counts, illegal, [cost for cost, _ in found]]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["initials"], *(pa.array(n, pa.int64()) for n in numbers), pa.array([e for _, e in found], pa.string())],
            ["conv_id", "initials", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audits to one row for each turn that stays or is new; a new turn has no ``old_place``."""
    for batch in batches:
        for conv, initials, audit in zip(*(batch[name].to_pylist() for name in ("conv_id", "initials", "audit")), strict=True):
            state, old, rows = START, 0, []
            for edit in audit:
                old += edit != "I"
                if edit == "K":
                    state = _after_keeping(state, initials[old - 1])
                    rows.append((conv, len(rows), old, None))
                elif edit != "D":
                    role, state = NEXT[state]
                    rows.append((conv, len(rows), old if edit == "R" else None, role))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "old_place", "new_role"]
            )


def _spelled(rows: DataFrame, place: str, *texts: str) -> DataFrame:
    """Each of ``texts`` joined in the order of ``place`` for each conversation, first in blocks, to keep rows small."""

    def joined(name: str, by: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, name))), lambda row: row[name]), "").alias(name)

    blocks = rows.groupBy("conv_id", F.floor(F.col(place) / 4096).alias("block")).agg(*(joined(t, place) for t in texts))
    return blocks.groupBy("conv_id").agg(*(joined(t, "block") for t in texts))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest way to mend it, and the turns as mended.

    ``turns`` has conv_id, turn, role and text; see ``ordered_turns`` for their order
    and for missing values. A turn counts under its first fault: blank, duplicate (of
    any earlier turn of its conversation, by role and text) or truncated (it doesn't
    end in a full stop, question mark or exclamation mark).

    The first result has for each conversation ``gaps`` (turn numbers missing between
    the least and the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit``, the
    edits by their letters; see ``cheapest_edits``. The second has ``conv_id, place,
    role, text`` of the mended turns, ``place`` counting from 0.
    """
    spark = turns.sparkSession
    path = work_dir(spark, "structure-repair")
    ordered = ordered_turns(turns, f"{path}/turns", "turn", "role", "text")
    same = ["conv_id", *CONTENT]
    ordered.groupBy(*same).agg(F.min("place").alias("first")).write.parquet(f"{path}/contents")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK)
        .when(F.col("first") < F.col("place"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    letters = ordered.join(spark.read.parquet(f"{path}/contents"), same).select(
        "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initials"), fault.alias("faults")
    )
    numbers = "blank long, duplicate long, truncated long, illegal long, cost long"
    audits = _spelled(letters, "place", "initials", "faults").mapInArrow(
        _audit, f"conv_id long, initials string, {numbers}, audit string"
    )
    audits.write.parquet(f"{path}/audits")
    audits = spark.read.parquet(f"{path}/audits")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    report = gaps.join(audits.drop("initials"), "conv_id")
    mended = audits.mapInArrow(_repaired, "conv_id long, place long, old_place long, new_role string")
    old = ordered.select("conv_id", F.col("place").alias("old_place"), "role", "text")
    mended = mended.join(old, ["conv_id", "old_place"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, mended
