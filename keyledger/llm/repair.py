"""Repairs the turn order of conversations with as few changes as possible.

A repaired conversation reads ``(system)? (user assistant)+``, or is empty. Each turn is kept (``K``), given another
role (``R``) or deleted (``D``), and empty turns can be inserted (``I``); ``COSTS`` says what each costs. Of several
cheapest repairs, the one whose letters come first in the alphabet is taken.

To find it, a first pass computes from the last turn backwards what each point of a repair still costs. The edits on a
cheapest way lead from point to point. All points are then ranked by what their best way reads, first by one letter, then
by two, four and so on: the rank of twice the length is the pair of a point's own rank and that of the point so many
edits ahead. The same doubled pointers list the edits of the chosen way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
LETTERS = ["D", "I", "K", "R"]
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1, "unfinished": 5}
# What is reported about a conversation as a whole.
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
WHITE_SPACE = " \t\n\x0b\f\r"

# Where a repair stands: at its start, or after a turn of the system, the user or the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that an inserted or renamed turn gets there, which is also where the repair stands then.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])


def _costs_to_end(role: list[int], unfit: list[bool], unfinished: list[bool], last: list[bool]) -> np.ndarray:
    """What a repair still costs at every point: one row per turn and one after each conversation's last turn (there
    ``last`` is set), one column per place where the repair can stand."""
    delete, insert, rename = COSTS["D"], COSTS["I"], COSTS["R"]
    costs = np.empty((len(last), 4), dtype=np.int64)
    start = system = user = assistant = 0
    for i in range(len(last) - 1, -1, -1):
        if last[i]:
            start, system, user, assistant = 0, 2 * insert, insert, 0
        else:
            keeps = not unfit[i]
            more = COSTS["unfinished"] if unfinished[i] else 0
            as_user = user + more + (role[i] != _USER) * rename
            as_assistant = assistant + more + (role[i] != _ASSISTANT) * rename
            as_system = system + more
            start, system, user, assistant = (c + delete for c in (start, system, user, assistant))
            if keeps:
                if role[i] == _SYSTEM:
                    start = min(start, as_system)
                start, system, assistant = min(start, as_user), min(system, as_user), min(assistant, as_user)
                user = min(user, as_assistant)
            user, assistant = min(user, assistant + insert), min(assistant, user + insert)
            start, system = min(start, user + insert), min(system, user + insert)
        costs[i] = start, system, user, assistant
    return costs


def _cheapest_edits(costs: np.ndarray, role: np.ndarray, unfit: np.ndarray, unfinished: np.ndarray,
                    last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every letter and point, the point that this edit leads to, and whether it lies on a cheapest way. Point
    ``4 * i + p`` is before turn ``i``, with the repair standing at ``p``."""
    i, p = np.divmod(np.arange(costs.size), 4)
    cost, follows = costs.ravel(), _NEXT[p]
    turn = ~last[i]
    after = 4 * np.minimum(i + 1, len(last) - 1)
    kept = turn & ~unfit[i]
    more = COSTS["unfinished"] * unfinished[i]
    fits = (role[i] == follows) | ((role[i] == _SYSTEM) & (p == _START))
    target = np.stack([after + p, 4 * i + follows, after + np.where(role[i] == _SYSTEM, _SYSTEM, follows), after + follows])
    open_end = turn | (cost > 0)
    valid = np.stack([turn & (cost == cost[target[0]] + COSTS["D"]), open_end & (cost == cost[target[1]] + COSTS["I"]),
                      kept & fits & (cost == cost[target[2]] + more), kept & (cost == cost[target[3]] + COSTS["R"] + more)])
    return target, valid


def least_repairs(role: np.ndarray, unfit: np.ndarray, unfinished: np.ndarray, first: np.ndarray):
    """Repairs of many conversations at once. Turns lie one after another; ``first`` holds where each conversation
    begins. ``role`` is 1 to 3 for system, user and assistant, else 0; ``unfit`` turns must go.

    Returns per conversation its cost and number of edits, and per edit its letter (place in ``LETTERS``) and the role
    it gives.
    """
    ends = np.append(first[1:], len(role))  # one more point after each conversation's last turn
    role, unfit, unfinished = (np.insert(a, ends, 0) for a in (role, unfit, unfinished))
    last = np.insert(np.zeros(len(role) - len(ends), dtype=bool), ends, True)
    costs = _costs_to_end(role.tolist(), unfit.tolist(), unfinished.tolist(), last.tolist())
    target, valid = _cheapest_edits(costs, role, unfit.astype(bool), unfinished.astype(bool), last)
    points = np.arange(costs.size)
    done = ~valid.any(axis=0)
    # a point's edits all have different letters, so its best way begins with the first of them
    letter = valid.argmax(axis=0)
    ahead = np.where(done, points, target[letter, points])
    rank, length = np.where(done, 0, letter + 1), (~done).astype(np.int64)
    while not done[ahead].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        length = length + length[ahead]
        ahead = ahead[ahead]
    choice = np.where(valid, np.arange(4)[:, None] * (rank.max() + 1) + rank[target], np.iinfo(np.int64).max).argmin(axis=0)
    jump = np.where(done, points, target[choice, points])
    start = 4 * (first + np.arange(len(first))) + _START
    edits = length[start]
    at = np.repeat(start, edits)
    step = np.arange(len(at)) - np.repeat(np.cumsum(edits) - edits, edits)
    following = jump
    while step.any():
        odd = (step & 1).astype(bool)
        at[odd] = jump[at[odd]]
        jump, step = jump[jump], step >> 1
    return costs.ravel()[start], edits, choice[at], following[at] % 4


def _starts(ids: pa.Array) -> np.ndarray:
    """Where each run of equal ids begins; null is an id like any other."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if len(parts) > 1 else parts[0]


def _planned(turns: pa.RecordBatch) -> pa.RecordBatch:
    """The edits of whole conversations in order, with what is wrong with each conversation."""
    first = _starts(turns["conv_id"])
    sizes = np.diff(np.append(first, len(turns)))
    which = np.repeat(np.arange(len(first)), sizes)
    role = turns["role_no"].to_numpy()
    tail = turns["tail"].to_numpy()
    same = np.lexsort((np.arange(len(turns)), turns["identity"].to_numpy(), which))
    repeats = np.zeros(len(turns), dtype=bool)
    identity = turns["identity"].to_numpy()[same]
    repeats[same[1:]] = (identity[1:] == identity[:-1]) & (which[same][1:] == which[same][:-1])
    blank, unfinished = tail == 0, tail == 1
    repeated = repeats & ~blank
    unfinished = unfinished & ~repeated
    allowed = np.isin(role[:-1] * 4 + role[1:], [_SYSTEM * 4 + _USER, _USER * 4 + _ASSISTANT, _ASSISTANT * 4 + _USER])
    illegal = np.append(False, ~allowed & (which[1:] == which[:-1]))
    known = turns["turn"].is_valid().to_numpy(zero_copy_only=False)
    turn = turns["turn"].fill_null(0).to_numpy()
    new = known & np.append(True, (np.diff(turn) != 0) | ~known[:-1] | (np.diff(which) != 0))
    top = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), first)
    bottom = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
    distinct = np.add.reduceat(new.astype(np.int64), first)
    cost, edits, letter, becomes = least_repairs(role, blank | repeated, unfinished, first)
    count = {name: np.add.reduceat(flag.astype(np.int64), first)
             for name, flag in [("blank", blank), ("duplicate", repeated), ("truncated", unfinished), ("illegal", illegal)]}
    report = {"gaps": np.where(distinct > 0, top - bottom + 1 - distinct, 0), **count, "cost": cost}
    return pa.record_batch({
        "conv_id": turns["conv_id"].take(pa.array(np.repeat(first, edits))),
        "place": np.arange(len(letter)) - np.repeat(np.cumsum(edits) - edits, edits),
        "letter": letter, "becomes": becomes, **{name: np.repeat(v, edits) for name, v in report.items()}})


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every conversation comes twice: first its turns without their texts, then with them. So its edits are known
    when the texts arrive, and no text is held back."""
    turns, edits = [], []
    for batch in batches:
        if not len(batch):
            continue
        has_text = batch["has_text"]
        bare, texts = batch.filter(pc.invert(has_text)), batch.filter(has_text)
        if len(bare):
            turns.append(bare)
        if turns and (has_text[-1].as_py() or len(_starts(turns[-1]["conv_id"])) > 1 or len(texts)):
            known = _joined(turns)
            whole = len(known) if has_text[-1].as_py() else int(_starts(known["conv_id"])[-1])
            turns = [known.slice(whole)] if whole < len(known) else []
            if whole:
                edits.append(_planned(known.slice(0, whole)))
        if len(texts):
            plan = _joined(edits)
            takes = plan["letter"].to_numpy() != LETTERS.index("I")
            taken = np.cumsum(takes)
            ready = int(np.searchsorted(taken, len(texts), side="right"))
            edits = [plan.slice(ready)] if ready < len(plan) else []
            yield _edited(plan.slice(0, ready), texts, takes[:ready], taken[:ready] - 1)


def _edited(plan: pa.RecordBatch, texts: pa.RecordBatch, takes: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    row = pa.array(row, mask=~takes)
    letter = pa.array(LETTERS).take(plan["letter"])
    given = pa.array(["", *ROLES]).take(plan["becomes"])
    role = pc.if_else(pc.is_in(letter, pa.array(["I", "R"])), given, texts["role"].take(row))
    columns = {"conv_id": plan["conv_id"], "place": plan["place"], "edit": letter, "role": role,
               "text": texts["text"].take(row).fill_null("")}
    return pa.record_batch({**columns, **{name: plan[name] for name in REPORT}})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit of every conversation (``conv_id``, ``turn``, ``role``, ``text``; other columns are not read).

    ``place`` numbers a conversation's edits, ``edit`` is the letter, ``role`` and ``text`` are those of the turn after
    it (of a deleted turn, those it had). The repaired conversation is what remains without the rows of edit ``D``.
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns without text, seen before, or
    without a final ``.``, ``!`` or ``?``; the first of these counts), ``illegal`` (neighbours out of order) and
    ``cost`` are the conversation's and repeat in all its rows. Rows of one conversation lie together in order.

    Turns are taken by number, null first; equal numbers by role, then by a hash of the text, so that repeated rows
    and ties have one order. A null role or text counts as one space. Null is a conversation like any other.
    A role counts by its first letter. An empty table gives an empty result.

    A conversation is read by one task, which keeps about 300 bytes per turn but none of its texts.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    tail = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    turns = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
             .select("*", F.xxhash64("role", "text").alias("identity"),
                     sum((F.when(initial == name[0], no).otherwise(0) for no, name in enumerate(ROLES, 1)), F.lit(0))
                     .cast("int").alias("role_no"),
                     F.when(tail == "", 0).when(tail.isin(".", "!", "?"), 2).otherwise(1).cast("int").alias("tail"))
             .withColumn("has_text", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("has_text"), F.col("text"))))
    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "has_text", F.col("turn").asc_nulls_first(), "role", "identity")
    return ordered.mapInArrow(_repaired, "conv_id %s, place long, edit string, role string, text string, %s"
                              % (id_type, ", ".join(name + " long" for name in REPORT)))


def _summary_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", id_type), *[(name, pa.int64()) for name in REPORT], ("audit", pa.string()),
                      ("repaired_sha256", pa.string())])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *REPORT]
    current, audit, digest, separator = None, [], None, b""

    def closed() -> dict:
        return {**current, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        out = []
        if not len(batch):
            continue
        first = _starts(batch["conv_id"])
        place, edit = batch["place"].to_numpy(), batch["edit"]
        for start, end in zip(first, np.append(first[1:], len(batch))):
            if place[start] == 0:
                if current is not None:
                    out.append(closed())
                current = {name: batch[name][int(start)].as_py() for name in names}
                audit, digest, separator = [], sha256(), b""
            rows = batch.slice(start, end - start)
            audit.append("".join(rows["edit"].to_pylist()))
            rows = rows.filter(pc.not_equal(rows["edit"], "D"))
            for role, text in zip(rows["role"].to_pylist(), rows["text"].to_pylist()):
                digest.update(separator + ("%s:%s" % (role, text)).encode())
                separator = b"\n"
        if out:
            yield pa.RecordBatch.from_pylist(out, _summary_schema(batch.schema.field("conv_id").type))
    if current is not None:
        yield pa.RecordBatch.from_pylist([closed()], _summary_schema(batch.schema.field("conv_id").type))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``' result, which must still be in its order: the columns
    about the conversation, ``audit`` (the letters of its edits) and ``repaired_sha256`` (digest of the repaired turns
    as ``role:text`` lines)."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_summaries, "conv_id %s, %s, audit string, repaired_sha256 string"
                               % (id_type, ", ".join(name + " long" for name in REPORT)))
