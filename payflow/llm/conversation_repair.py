"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all.  Turns can be kept, deleted or given to the
other speaker, and empty turns can be inserted.  A depth-first branch-and-bound
search finds the cheapest edits: it keeps an explicit stack and the best repair
so far, drops a prefix that cannot beat it even at the lowest cost that the
remaining turns can have, and remembers the best prefix per turn and speaker.

Long conversations are cut into pieces of ``PIECE`` turns.  Each piece is solved
for every speaker before it and every last speaker in it, and neighbouring
solutions are joined, so neither a task nor a search grows with a conversation.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby, product
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from payflow.operators.running import running_total
from payflow.sources.scratch import Scratch

PIECE = 32  # turns that one search repairs
JOINED = 64  # neighbouring solutions that are joined at a time

#: Who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Letters of an edit script.  They sort like the initials of delete, insert, keep and relabel.
DELETE, KEEP = "D", "K"
INSERT, RELABEL = "HI", "RS"  # a user turn, an assistant turn
DELETE_COST, INSERT_COST, RELABEL_COST, TRUNCATED_COST = 4, 3, 3, 3

#: A turn is a letter: D must go; s, u, a and x (any other role) may stay, in upper case if the text is cut off.
MUST_GO = "D"
#: What each costs at least, unless it is a system turn that comes first.
LEAST_COST = dict.fromkeys("ua", 0) | dict.fromkeys("UA", TRUNCATED_COST) | dict.fromkeys("sx", RELABEL_COST) | dict.fromkeys("SX" + MUST_GO, DELETE_COST)

BLANK = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
KEY = ["no_id", "conversation"]
SOLUTIONS = ArrayType(StructType().add("before", "integer").add("after", "integer").add("cost", "long").add("script", "string"))


def _edits(turn: str | None, last: int):
    """``letter, cost, turns used, next speaker`` of every edit that may come next."""
    speaker = int(last == USER)  # whose turn it is: 0 the user's, 1 the assistant's
    following = (USER, ASSISTANT)[speaker]
    yield INSERT[speaker], INSERT_COST, 0, following
    if turn is None:
        return
    yield DELETE, DELETE_COST, 1, last
    if turn != MUST_GO:
        more = TRUNCATED_COST if turn.isupper() else 0
        if turn.lower() == "ua"[speaker]:
            yield KEEP, more, 1, following
        else:
            yield RELABEL[speaker], RELABEL_COST + more, 1, following
        if turn.lower() == "s" and last == START:
            yield KEEP, more, 1, SYSTEM


@lru_cache(1 << 16)
def cheapest_script(turns: str, before: int = START, after: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """The cost and script of the cheapest repair that ends with one of these speakers; of equal ones, the first by ASCII."""
    rest = [0] * (len(turns) + 1)
    for at in reversed(range(len(turns))):
        rest[at] = LEAST_COST[turns[at]] + rest[at + 1]
        if turns[at:at + 2] in ("uu", "aa"):  # needs a turn in between, another speaker or one turn less
            rest[at] = max(rest[at], INSERT_COST + rest[at + 2])
    best: tuple[int, str] | None = None
    known: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, before, 0, "")]
    while stack:
        at, last, cost, script = stack.pop()
        least = cost + rest[at] - (RELABEL_COST if last == START else 0)
        if best and (least, script) > (best[0], best[1][:len(script)]):
            continue
        if (at, last) in known and known[at, last] <= (cost, script):
            continue
        known[at, last] = cost, script
        if at == len(turns) and last in after:
            best = min(best or (cost, script), (cost, script))
            continue
        steps = [(cost + more + rest[at + used], letter, at + used, following, cost + more)
                 for letter, more, used, following in _edits(turns[at] if at < len(turns) else None, last)]
        stack += [(to, following, total, script + letter) for _, letter, to, following, total in sorted(steps, reverse=True)]
    return best


@F.pandas_udf(SOLUTIONS)
def _solved(turns: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """The cheapest repair of each piece for every speaker before it and at its end."""
    found = []
    for own, begins, ends in zip(turns, first, last, strict=True):
        ways = product([START] if begins else range(4), ENDS if ends else range(4))
        found.append([(a, b, *best) for a, b in ways if (best := cheapest_script(own, a, (b,)))])
    return pd.Series(found)


@F.pandas_udf(SOLUTIONS)
def _in_a_row(solutions: pd.Series) -> pd.Series:
    """The solutions of neighbouring pieces, in order of ``piece``, as those of one longer piece."""
    found = []
    for own in solutions:
        first, *others = (list(piece) for _, piece in groupby(own, itemgetter("piece")))
        whole = {(s["before"], s["after"]): (s["cost"], s["script"]) for s in first}
        for piece in others:
            longer: dict[tuple[int, int], tuple[int, str]] = {}
            for (before, middle), (cost, script) in whole.items():
                for s in piece:
                    if s["before"] == middle:
                        way, both = (before, s["after"]), (cost + s["cost"], script + s["script"])
                        longer[way] = min(longer.get(way, both), both)
            whole = longer
        found.append([(*way, *best) for way, best in whole.items()])
    return pd.Series(found)


def _with_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in its conversation, its first ``fault`` and its letter ``turn_kind``."""
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = conversations.select(F.col("conv_id").isNull().alias("no_id"), F.coalesce("conv_id", F.lit(0)).alias("conversation"),
                                "turn", "role", "text", content.alias("content"))
    # Turns without a number come first; they may be many, so the hash of their content orders and deals them.
    unnumbered = F.when(F.col("turn").isNull(), F.col("content"))
    part = F.when(F.col("turn").isNull(), F.lit(-2**63) + F.shiftrightunsigned("content", 54)).otherwise(F.shiftright("turn", 10))
    placed = running_total(rows.withColumn("part", part), KEY, "part",
                           [F.asc_nulls_first("turn"), unnumbered, "role", "text"], F.lit(1), "place")
    scratch = Scratch(conversations.sparkSession, "conversations")
    placed = scratch.save(placed.drop("part"))
    first = placed.groupBy(*KEY, "content").agg(F.min("place").alias("first_place"))
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(BLANK), "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~text.rlike(FINISHED), "truncated"))
    initial = F.substring("role", 1, 1)
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return scratch.save(placed.join(first, [*KEY, "content"]).select(*KEY, "turn", "place", "role", "text", fault.alias("fault"), who.alias("who")))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    ``conversations`` has the columns ``conv_id, turn, role, text``; others are
    ignored.  Turns are taken by number, those without one first, and equal
    numbers by role and text.  A turn is blank without a visible character, a
    duplicate if an earlier one has its role and text, and truncated if it does
    not end in ``.``, ``!`` or ``?``.  A NULL role or text counts as empty, and
    rows without ``conv_id`` are one conversation.

    The first result has a row per conversation: ``conv_id, gaps`` (turn numbers
    missing in between), ``blank, duplicate, truncated, illegal`` (neighbours
    that may not follow each other), ``cost`` and ``audit``, the initials of the
    edits (delete, insert, keep, relabel).  The second has a row per turn that is
    left or new: ``conv_id, place`` (of the old turn it stands at), ``part``
    (order there), ``role, text`` and ``edit``.
    """
    scratch = Scratch(conversations.sparkSession, "repaired")
    turns = _with_faults(conversations)
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper("who")).otherwise(F.col("who")))
    letters = F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"), "who")))
    pieces = (turns.groupBy(*KEY, F.expr(f"place div {PIECE}").alias("piece")).agg(letters.alias("letters"))
              .select(*KEY, "piece", F.array_join("letters.kind", "").alias("kinds"), F.array_join("letters.who", "").alias("speakers")))
    ordered = Window.partitionBy(*KEY).orderBy("piece")  # one row per PIECE turns
    before = F.coalesce(F.right(F.lag("speakers").over(ordered), F.lit(1)), F.lit(""))
    pieces = pieces.withColumn("speakers", F.concat(before, "speakers")).withColumn("is_last", F.lead("piece").over(ordered).isNull())
    pieces = scratch.save(pieces.select(
        *KEY, "piece", (F.length("speakers") - 1 - F.regexp_count("speakers", F.lit("(?=su|ua|au)"))).alias("illegal"),
        _solved("kinds", F.col("piece") == 0, "is_last").alias("solutions")))
    longest = pieces.agg(F.max("piece")).first()[0] or 0
    while longest:
        longest //= JOINED
        numbered = F.transform("solutions", lambda s: F.struct("piece", *(s[c].alias(c) for c in ("before", "after", "cost", "script"))))
        neighbours = F.array_sort(F.flatten(F.collect_list(numbered)))
        joined = (pieces.groupBy(*KEY, F.expr(f"piece div {JOINED}").alias("next"))
                  .agg(F.sum("illegal").alias("illegal"), neighbours.alias("neighbours")))
        pieces = scratch.save(joined.select(*KEY, F.col("next").alias("piece"), "illegal", _in_a_row("neighbours").alias("solutions")))

    cheapest = F.array_min(F.transform("solutions", lambda s: F.struct(s["cost"].alias("cost"), s["script"].alias("script"))))
    repairs = pieces.select(*KEY, F.col("illegal").cast("long").alias("illegal"), cheapest.alias("best")).select(*KEY, "illegal", "best.*")
    conv_id = F.when(~F.col("no_id"), F.col("conversation")).alias("conv_id")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy(*KEY).agg(F.coalesce(missing, F.lit(0)).alias("gaps"),
                                     *(F.count_if(F.coalesce(F.col("fault") == x, F.lit(False))).alias(x) for x in ("blank", "duplicate", "truncated")))
    reports = counts.join(repairs, KEY).select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                               F.translate("script", INSERT + RELABEL, "IIRR").alias("audit"))

    # The part of a script that belongs to a turn: what is inserted before it, then its own edit.
    steps = repairs.select(*KEY, F.posexplode(F.regexp_extract_all("script", F.lit("[HI]*[DKRS]|[HI]+"), F.lit(0))).alias("place", "step"))
    repaired = steps.join(turns.select(*KEY, "place", "role", "text"), [*KEY, "place"], "left").select(
        conv_id, "place", "role", "text", F.posexplode(F.split(F.regexp_replace("step", DELETE, ""), "")).alias("part", "letter"))
    role = F.when(F.col("letter").isin("H", "R"), "user").when(F.col("letter").isin("I", "S"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("letter").isin("H", "I"), "").otherwise(F.col("text"))
    return reports, repaired.filter("letter != ''").select(
        "conv_id", "place", "part", role.alias("role"), text.alias("text"), F.translate("letter", INSERT + RELABEL, "IIRR").alias("edit"))
