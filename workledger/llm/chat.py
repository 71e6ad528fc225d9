"""Chat transcripts: recovering who speaks, and canonical rendering.

A transcript's turns are the observations of a hidden Markov model whose
states are the roles. Each turn shows a speaker marker (a speaker column, or
a leading "Name:" in its text, either of which may be missing) and features of
its lines. The tables are counted on Spark from turns whose speaker is known.
A marked turn keeps the role it names; the Viterbi path through the turns
between gives each unmarked one its role, and all are rendered alike.

Turns are put in order by range, not by conversation, and the path is joined
from stretches of bounded length, so one conversation may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.session import materialize

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
"""Names under which transcripts announce each role."""
UNMARKED = len(ROLES)
SHAPES = 24
OPENING, EDGE = -1, -2
"""In place of the marker before: none, as the turn opens its conversation;
not known yet, as the turn is the first of its partition."""
STRETCH = 2048
"""Consecutive turns decoded together."""


def _role_code(name: Column) -> Column:
    code = F.when(F.lit(False), F.lit(0))
    for i, role in enumerate(ROLES):
        code = code.when(name.isin(*SPEAKERS[role]), F.lit(i))
    return code


def observed(turns: DataFrame) -> DataFrame:
    """``turns`` with ``marker`` (a role's number, or ``UNMARKED``), ``other``
    (a stated role that is none of ``ROLES``, else null), ``shape`` (a class of
    line features) and ``body``: the text, without the marker that opens it
    where that alone tells the role."""
    text, stated = F.coalesce("text", F.lit("")), F.lower(F.trim(F.coalesce("role", F.lit(""))))
    names = "|".join(n for role in ROLES for n in SPEAKERS[role])
    lead = rf"(?i)^\s*({names})\s*:\s*"
    spoken = F.lower(F.regexp_extract(text, lead, 1))
    chars, lines = F.length(text), F.size(F.split(text, "\n"))
    shape = (F.least(F.lit(5), F.floor(F.log2(1 + chars / 64))) * 4
             + F.when(lines > 2, 2).otherwise(0) + F.when(text.rlike(r"\?\s*$"), 1).otherwise(0))
    leads = (stated == "") & _role_code(spoken).isNotNull()
    return turns.withColumns({
        "marker": F.coalesce(_role_code(stated), F.when(leads, _role_code(spoken)), F.lit(UNMARKED)).cast("int"),
        "other": F.when((stated != "") & _role_code(stated).isNull(), stated),
        "shape": shape.cast("int"),
        "body": F.when(leads, F.regexp_replace(text, lead, "")).otherwise(text)})


def in_order(turns: DataFrame) -> DataFrame:
    """``row, place, before, marker, shape`` of every turn: ``place`` ascends
    through all conversations, ``before`` is the marker of the turn before."""
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("tie"), F.col("row")]
    kind = dict(turns.dtypes)["conv_id"]

    def look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, marker = None, EDGE
        for batch in batches:
            if not batch.num_rows:
                continue
            talks, markers = batch.column("conv_id").to_pylist(), batch.column("marker").to_pylist()
            before = [m if a == b else OPENING for a, b, m in zip([talk, *talks], talks, [marker, *markers])]
            if marker == EDGE:
                before[0] = EDGE
            talk, marker = talks[-1], markers[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.int32())],
                                             [*batch.schema.names, "before"])

    placed = materialize(
        turns.select("conv_id", "turn", "tie", "row", "marker", "shape")
        .repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("conv_id", "row", "marker", "shape", F.monotonically_increasing_id().alias("place"))
        .mapInArrow(look_back, f"conv_id {kind}, row long, marker int, shape int, place long, before int"), "order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    by_part = Window.orderBy("part")  # one row for each partition
    edges = (placed.groupBy("part")
             .agg(F.min_by("conv_id", "place").alias("first"), F.max_by("conv_id", "place").alias("last"),
                  F.max_by("marker", "place").alias("marker"))
             .select("part", F.when(F.lag("last").over(by_part).eqNullSafe(F.col("first")),
                                    F.lag("marker").over(by_part)).alias("edge")))
    before = F.when(F.col("before") == EDGE, F.coalesce("edge", F.lit(OPENING))).otherwise(F.col("before"))
    return placed.join(F.broadcast(edges), "part").select("row", "place", before.alias("before"), "marker", "shape")


def learn(ordered: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of first roles, of role to role, and of each role's
    shapes, counted from the marked turns."""
    counts = (ordered.filter(F.col("marker") < UNMARKED)
              .groupBy("before", "marker", "shape").agg(F.count(F.lit(1)).alias("n")).collect())
    first, move, shape = np.ones(len(ROLES)), np.ones([len(ROLES)] * 2), np.ones([len(ROLES), SHAPES])
    for row in counts:
        shape[row["marker"], row["shape"]] += row["n"]
        if row["before"] == OPENING:
            first[row["marker"]] += row["n"]
        elif row["before"] < UNMARKED:
            move[row["before"], row["marker"]] += row["n"]
    return (np.log(first / first.sum()), np.log(move / move.sum(axis=1, keepdims=True)),
            np.log(shape / shape.sum(axis=1, keepdims=True)))


with np.errstate(divide="ignore"):
    ONLY = np.log(np.eye(len(ROLES)))
"""Row ``r`` rules out every role but ``r``."""


def follow(score: np.ndarray, turns: list[dict], model: tuple[np.ndarray, np.ndarray, np.ndarray]
           ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Best scores of paths through ``turns`` by last role, and each turn's
    best role before, for every row of ``score`` (by the role before them).

    Only a turn after an unmarked one depends on the path so far; after a
    marker, or at an opening, the path before it ends at its best.
    """
    first, move, shape = model
    enter = [*(np.tile(row, (len(ROLES), 1)) for row in move), move, np.tile(first, (len(ROLES), 1))]
    back = []
    for turn in turns:
        paths = score[:, :, None] + enter[turn["before"]]
        back.append(paths.argmax(axis=1))
        marker = turn["marker"]
        score = paths.max(axis=1) + (shape[:, turn["shape"]] if marker == UNMARKED else ONLY[marker])
    return score, back


def borders(reach: list[np.ndarray]) -> list[tuple[int, int]]:
    """Roles before and at the end of each stretch on the best path through
    all; ``reach`` has the stretches' scores by these two."""
    score, back = np.zeros(len(ROLES)), []
    for stretch in reach:
        paths = score[:, None] + stretch
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) - paths.max()
    end, found = int(score.argmax()), []
    for step in reversed(back):
        found.append((int(step[end]), end))
        end = found[-1][0]
    return found[::-1]


def recovered(ordered: DataFrame) -> DataFrame:
    """``row, code``: the likeliest role's number for every unmarked turn;
    ties go to the first role."""
    spark = ordered.sparkSession
    turn = F.struct("place", "row", "before", "marker", "shape")
    stretches = materialize(
        ordered.filter((F.col("marker") == UNMARKED) | (F.col("before") == UNMARKED))
        .groupBy(F.floor(F.col("place") / STRETCH).alias("stretch"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns")), "stretches")
    model = spark.sparkContext.broadcast(learn(ordered))

    @F.arrow_udf("array<double>")
    def reach(turns: pa.Array) -> pa.Array:
        return pa.array([follow(ONLY, t.as_py(), model.value)[0].ravel() for t in turns], pa.list_(pa.float64()))

    scored = sorted(stretches.select("stretch", reach("turns").alias("reach")).collect())
    ends = borders([np.reshape(r["reach"], ONLY.shape) for r in scored])
    known = spark.sparkContext.broadcast({r["stretch"]: e for r, e in zip(scored, ends)})

    @F.arrow_udf("array<int>")
    def decode(stretch: pa.Array, turns: pa.Array) -> pa.Array:
        paths = []
        for number, t in zip(stretch.to_pylist(), turns):
            before, end = known.value[number]
            path = [end]
            for step in follow(ONLY[[before]], t.as_py(), model.value)[1][:0:-1]:
                path.append(int(step[0, path[-1]]))
            paths.append(path[::-1])
        return pa.array(paths, pa.list_(pa.int32()))

    return (stretches.select(F.explode(F.arrays_zip("turns", decode("stretch", "turns").alias("codes"))).alias("t"))
            .filter(F.col("t.turns.marker") == UNMARKED).select("t.turns.row", F.col("t.codes").alias("code")))


def render(role: Column, body: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.trim(body), F.lit("\n<|end|>"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Every turn with its recovered role and canonical rendering.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, turn,
    role`` and ``rendered``. A role is one of ``ROLES``, or the stated one if
    it is another, such as a tool's; such turns take no part in the model.
    Turns follow their number; those without one come last, ties by a hash of
    the text. A null text is rendered empty, rows without ``conv_id`` form one
    conversation, repeated rows stay, and an empty table gives no rows. Only
    texts of unmarked turns are stored on the way.
    """
    seen = observed(turns)
    unmarked, known = F.col("marker") == UNMARKED, F.col("other").isNull()
    kept = materialize(seen.filter(known).select(
        "conv_id", "turn", "marker", "shape", F.when(unmarked, F.col("body")).alias("body"),
        F.xxhash64("body").alias("tie"), F.monotonically_increasing_id().alias("row")), "turns")
    found = kept.filter(unmarked).join(recovered(in_order(kept)), "row")
    names = F.array(*map(F.lit, ROLES))
    stated = F.coalesce("other", F.element_at(names, F.col("marker") + 1))
    return (seen.filter(~unmarked | ~known).select("conv_id", "turn", stated.alias("role"), "body")
            .unionByName(found.select("conv_id", "turn", F.element_at(names, F.col("code") + 1).alias("role"), "body"))
            .select("conv_id", "turn", "role", render(F.col("role"), F.col("body")).alias("rendered")))
