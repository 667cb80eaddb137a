"""Documents with similar sets of word n-grams, joined by PartEnum signatures.

Two sets that are similar enough differ in few elements.  Sets of about one
size are split over so many partitions of the element domain that at least one
group of partitions has a single difference at most; leaving out each
partition of a group in turn then gives both sets a common signature
(Arasu, Ganti and Kaushik, 2006).

Sets with a common signature are not paired with each other, for a signature
can have many.  Each is compared with one leader, the set that has most in
common with the others.  Where two sets are similar but not both to their
leader, they differ from it in the same elements, so a prefix-filtered join on
these differences finds the pair.

That join doesn't pair sets either, for two clusters of near copies can have
the same leader.  Each set has a home, the leader that most of its cluster are
similar to, and homes are joined.  Only where two homes are so near that some
of their sets can be similar, the outer sets of one are compared with the
other home, and then with the sets around it that differ in the same elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize
from tenderscope.llm.components import connected_components
from tenderscope.llm.phrases import keyed
from tenderscope.llm.words import Words, mix, text_slices

SHINGLE = 5
#: Two documents are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles of a text that are looked up in the corpus before signatures are made: a similar pair has at least
#: four fifths of them in common, so a text that shares less than a quarter is in none, but for one in 10 billion.
TESTED = 32
#: Below this size, partitions can be empty in similar sets too, and an empty one counts as common.
SMALL = 64
#: Bytes kept of each shingle where whole sets are stored and compared; most of what the join writes is these sets.
#: Two shingles of a pair of sets with a thousand each look alike with a chance of 1 in 100 million.
STORED = 6
#: Pairs whose differences are held in memory together.
COMPARED_ROWS = 1_000


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batch with the distinct shingles of each text, sorted; a text of fewer words is a single one."""
    for row, end, data, offsets in text_slices(batch["text"]):
        words = Words(data, offsets, lower=True)
        runs, sets = words.runs(SHINGLE), []
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if last - first >= SHINGLE:
                sets.append(np.unique(runs[first : last - SHINGLE + 1]))
            else:
                sets.append(words.between(np.array([first]), np.array([last])) if last > first else runs[:0])
        yield batch.slice(row, end - row), sets


def _twin(values: np.ndarray) -> bytes:
    """An identity of a set."""
    return mix(values, 1).sum().tobytes() + mix(values, 2).sum().tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the number of shingles, an identity of the set, and the shingles to look up."""
    for batch, values in (part for batch in batches for part in _shingle_sets(batch)):
        # A similar text can be longer, and must offer all that this one looks up.
        offered = [v[: np.searchsorted(v, _share(1.25 * TESTED, len(v)), side="right")].view(np.int64) for v in values]
        tested = [int(np.searchsorted(v, _share(TESTED, len(v)), side="right")) for v in values]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array([len(v) for v in values], pa.int64()), pa.array([_twin(v) for v in values], pa.binary()), pa.array(offered, pa.list_(pa.int64())), pa.array(tested, pa.int64())],
            ["doc_id", "text_key", "n_shingles", "twin", "offered", "tested"],
        )


def _packed(values: np.ndarray) -> bytes:
    """The upper bytes of each value, which keep the order."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - STORED :].tobytes()


def _unpacked(stored: pa.Buffer) -> np.ndarray:
    upper = np.frombuffer(stored, np.uint8).reshape(-1, STORED)
    values = np.zeros((len(upper), 8), np.uint8)
    values[:, 8 - STORED :] = upper
    return values.view("<u8").ravel()


def _share(wanted: float, size: int) -> np.uint64:
    """The value below which a set of random values has about ``wanted`` of its ``size`` elements."""
    return np.uint64(min((1 << 64) - 1, int(wanted / max(size, 1) * 2.0**64)))


def differences(a: int, b: int, percent: int) -> int:
    """How many elements two similar sets of these sizes can differ in."""
    return (a + b) * (100 - percent) // (100 + percent)


def signatures(values: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set, for its own band of sizes and the next if a similar set can lie there."""
    out, low, high = [], 1, 8
    while low * percent <= len(values) * 100:
        if len(values) <= high:
            groups = -(-(differences(high, high, percent) + 1) // 2)
            dealt = mix(values, high)
            part = (dealt % np.uint64(3 * groups)).astype(np.int64)
            sums = np.zeros(3 * groups, dtype=np.uint64)
            np.add.at(sums, part, mix(dealt, 5))
            sums = sums.reshape(groups, 3)
            # Each group without one of its three partitions.
            pairs = np.stack([sums[:, [1, 2]], sums[:, [0, 2]], sums[:, [0, 1]]], axis=1).reshape(-1, 2)
            marks = mix(mix(pairs[:, 0]) + pairs[:, 1], 6) + mix(np.arange(len(pairs), dtype=np.uint64), high)
            out.append(marks if high < SMALL else marks[pairs.any(axis=1)])
        low, high = high + 1, high * 3 // 2
    return np.unique(np.concatenate(out)) if out else values[:0]


def _signed(percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in (part for batch in batches for part in _shingle_sets(batch)):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([_packed(v) for v in values], pa.binary()), pa.array([signatures(v, percent).view(np.int64) for v in values], pa.list_(pa.int64()))],
                ["doc_id", "shingles", "signatures"],
            )

    return sign


def _compare(percent: int):
    """Compare sets with their leaders: are they similar, and in which elements do they differ?"""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, COMPARED_ROWS) for batch in batches for start in range(0, len(batch), COMPARED_ROWS)):
            similar, sizes, differ, prefix = [], [], [], []
            for own, lead in zip(batch["own"], batch["lead"]):
                own, lead = (_unpacked(x.as_buffer()) for x in (own, lead))
                extra, missing = np.setdiff1d(own, lead, True), np.setdiff1d(lead, own, True)
                sizes.append(len(own))
                differ.append(len(extra) + len(missing))
                similar.append(differ[-1] <= differences(len(own), len(lead), percent))
                # Of the differences in one order for all, so many that a similar set must share one of them.
                most = differences(len(own), len(own) * 100 // percent, percent) + 1
                prefix.append(np.concatenate([extra, missing])[:most].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["leader"], pa.array(similar, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(differ, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
                ["doc_id", "leader", "similar", "size", "differ", "prefix"],
            )

    return compare


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    # Both sides read the same columns under the same names, so they share one shuffle.
    sets = sets.select("doc_id", "shingles")
    own, lead = sets.alias("own"), sets.alias("lead")
    return pairs.alias("pair").join(own, F.col("pair.doc_id") == F.col("own.doc_id")).join(lead, F.col("pair.leader") == F.col("lead.doc_id")).select(
        "pair.doc_id", "pair.leader", F.col("own.shingles").alias("own"), F.col("lead.shingles").alias("lead")
    )


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    schema = "doc_id bigint, leader bigint, similar boolean, size bigint, differ bigint, prefix array<bigint>"
    return materialize(_with_sets(pairs, sets).mapInArrow(_compare(percent), schema))


def _members(compared: DataFrame, clusters: DataFrame) -> DataFrame:
    """The cluster and the home of each set that was compared, and how far it is ``away`` from home."""
    links = compared.where("similar")
    followed = links.join(links.groupBy("leader").agg(F.count("*").alias("n")), "leader")
    homes = followed.groupBy("doc_id").agg(F.max(F.struct("n", "leader", "differ")).alias("top"))
    return materialize(
        compared.groupBy("doc_id").agg(F.first("size").alias("size")).join(homes, "doc_id", "left").join(clusters.withColumnRenamed("a", "doc_id"), "doc_id", "left")
        .select("doc_id", "size", F.coalesce("top.leader", "doc_id").alias("home"), F.coalesce("top.differ", F.lit(0)).alias("away"), F.coalesce("component", "doc_id").alias("cluster"))
    )


def _near_homes(compared: DataFrame, members: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """Homes of different clusters whose sets differ from a common leader in the same elements; the larger one leads."""
    each = compared.join(members.select("doc_id", "home", "cluster"), "doc_id").select("leader", "home", "cluster", "size", "differ", F.posexplode("prefix").alias("place", "element"))
    spread = each.groupBy("leader", "element", "home").agg(
        F.first("cluster").alias("cluster"), F.max("size").alias("size"), F.min("place").alias("place"),
        F.min(F.col("differ") - F.col("place")).alias("low"), F.max(F.col("differ") - F.col("place")).alias("high"),
    ).join(homes.select("home", "n"), "home")
    x, y = spread.alias("x"), spread.alias("y")
    # What comes before the common element differs, and so does what one has left more than the other.
    least = F.expr("x.place + y.place + greatest(x.low - y.high, y.low - x.high, 0)")
    return x.join(
        y,
        (F.col("x.leader") == F.col("y.leader")) & (F.col("x.element") == F.col("y.element")) & (F.col("x.cluster") != F.col("y.cluster"))
        & F.expr("x.n < y.n or x.n = y.n and x.home < y.home") & (least <= F.expr(_allowed("x.size", "y.size", percent))),
    ).select(F.col("x.home").alias("doc_id"), F.col("y.home").alias("leader")).distinct()


def _allowed(a: str, b: str, percent: int) -> str:
    """SQL for ``differences``."""
    return f"({a} + {b}) * {100 - percent} div {100 + percent}"


def _outer_sets(near: DataFrame, members: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """Sets that can be similar to one of another home, as far as their distances from home tell."""
    own, other = homes.select(F.col("home").alias("doc_id"), "most"), homes.select(F.col("home").alias("leader"), F.col("most").alias("other_most"), "radius")
    gaps = near.where("not similar").join(own, "doc_id").join(other, "leader").select(
        F.col("doc_id").alias("home"), "leader", (F.col("differ") - F.expr(_allowed("most", "other_most", percent)) - F.col("radius")).alias("gap")
    )
    return members.join(gaps, "home").where("away >= gap").select("doc_id", "leader")


def _inner_pairs(outer: DataFrame, compared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Outer sets with the sets of another home that differ from it in the same elements, where nothing links the homes yet."""
    outer = outer.join(members.select("doc_id", "home"), "doc_id")
    apart = outer.groupBy("home", "leader").agg(F.max("similar").alias("linked")).where("not linked").select("home", "leader")
    outer = outer.join(apart, ["home", "leader"], "left_semi")
    around = compared.where("similar").join(outer.select("leader").distinct(), "leader", "left_semi").join(members.select("doc_id", F.col("home").alias("leader")), ["doc_id", "leader"], "left_semi")
    x, y = (d.select("leader", "doc_id", "size", "differ", F.posexplode("prefix").alias("place", "element")).alias(name) for d, name in ((outer, "x"), (around, "y")))
    least = F.expr("x.place + y.place + abs(x.differ - x.place - y.differ + y.place)")
    return x.join(
        y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.element") == F.col("y.element")) & (least <= F.expr(_allowed("x.size", "y.size", percent)))
    ).select(F.col("x.doc_id").alias("doc_id"), F.col("y.doc_id").alias("leader")).distinct()


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different sets, enough to connect all that are connected by similar pairs."""
    signed = sets.select("doc_id", F.explode("signatures").alias("signature"))
    common = signed.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(signed.join(common, "signature"))
    standing = shared.groupBy("doc_id").agg(F.sum("n").alias("standing"))
    leaders = shared.join(standing, "doc_id").groupBy("signature").agg(F.max(F.struct("standing", "doc_id")).alias("top"))
    # Written, so that the shuffled signatures are gone from disk before whole sets are shuffled.
    pairs = materialize(shared.join(leaders, "signature").select("doc_id", F.col("top.doc_id").alias("leader")).where("doc_id <> leader").distinct())
    compared = _compared(pairs, sets, percent)
    clusters = connected_components(compared.where("similar").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    members = _members(compared, clusters)
    homes = members.groupBy("home").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.max("size").alias("most"))
    near = _compared(_near_homes(compared, members, homes, percent), sets, percent)
    outer = _compared(_outer_sets(near, members, homes, percent), sets, percent)
    inner = _compared(_inner_pairs(outer, compared, members, percent), sets, percent)
    found = near.unionByName(outer).unionByName(inner).where("similar").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    return clusters.withColumnRenamed("component", "b").unionByName(found)


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar, directly or through others.

    Two documents are linked if ``100 * intersection >= percent * union``.
    Case of ASCII letters doesn't matter.  Only ``doc_id`` and ``text`` are
    read; other columns don't matter.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to.  A text of fewer words is one shingle.  Null and empty texts are
    linked with nothing, and neither are rows without an id, which get no
    component.  Rows that repeat an id have the same component, found by one of
    their texts.
    """
    texts = keyed(docs)
    sets = materialize(texts.mapInArrow(_sets, "doc_id bigint, text_key bigint, n_shingles bigint, twin binary, offered array<bigint>, tested bigint"))
    # Equal sets are one from here on, and the lowest document stands for it.
    twins = sets.where("n_shingles > 0 and doc_id is not null").groupBy("twin").agg(F.min("doc_id").alias("first"), F.min_by("text_key", "doc_id").alias("text_key"))
    chosen = twins.groupBy(F.col("first").alias("doc_id")).agg(F.min("text_key").alias("text_key"))
    offers = sets.join(chosen, ["doc_id", "text_key"], "left_semi").select("doc_id", F.posexplode("offered").alias("place", "shingle"), "tested")
    known = offers.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("shingle")
    common = offers.where("place < tested").select("doc_id", "shingle").join(known, "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("common"))
    likely = (
        sets.join(chosen, ["doc_id", "text_key"], "left_semi").join(common, "doc_id")
        .where(f"4 * common >= tested or tested < {TESTED // 2} and n_shingles > tested").select("doc_id", "text_key").distinct()
    )
    candidates = texts.join(likely, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text")
    signed = materialize(candidates.mapInArrow(_signed(percent), "doc_id bigint, shingles binary, signatures array<bigint>"))
    components = connected_components(_links(signed, percent))
    # An empty set has no twins, and so no other component than its own.
    return (
        sets.select("doc_id", "n_shingles", "twin")
        .join(twins, "twin", "left")
        .join(components.select(F.col("a").alias("first"), "component"), "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))
    )
