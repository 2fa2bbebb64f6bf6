"""Mix sources to target token counts by entropy balancing.

Each document gets a rate (how often the mix should take it) as near to 1 as the targets
allow, in weighted relative entropy: changing a document's rate costs as much as the
square root of its size, so long documents are neither dropped nor repeated first. The
solution tilts rates exponentially, ``rate = min(cap, exp(tilt * sqrt(size)))`` with one
tilt per source, and Newton's method finds the tilts from the convex dual: the words that
the rates take from a source must equal its target.

Everything runs as DataFrame expressions. Sources are solved side by side, each from a
histogram of its document sizes, so a source with a third of all rows costs no more than
another; rates are then rounded to whole copies that keep the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.tables import stored
from ledgerlink.llm.texts import WORD

NEWTON_STEPS = 40
CLASSES_PER_DOUBLING = 16
ORDER_BINS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    Sources in code point order (null last) take the ``weights`` in turn and divide
    ``share`` times the total size by them. No target exceeds ``cap`` times its source's
    size; what is cut off goes to the others by weight. With every source filled up to
    a common level per unit of weight, that level is the highest that any first k sources,
    by size per weight, would leave for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * cap
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least(F.col("source_size") * cap, F.col("weight") * F.col("level")).alias("target"))
    )


def _size_class(size: Column) -> Column:
    return F.round(F.log2(size) * CLASSES_PER_DOUBLING).cast("int")


def _root_size(size_class: Column) -> Column:
    return F.pow(F.lit(2.0), size_class / (2.0 * CLASSES_PER_DOUBLING))


def _rate(tilt: Column, root: Column, cap: float) -> Column:
    return F.least(F.lit(cap), F.exp(tilt * root))


def source_tilts(rows: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with each source's ``tilt``, for ``rows(source, size)``.

    Newton steps stay inside a bracket that always holds the solution; a step that would
    leave it halves the bracket instead.
    """
    histogram = (
        rows.where("size > 0")
        .groupBy("source", _size_class(F.col("size")).alias("class"))
        .agg(F.sum("size").cast("double").alias("words"))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct(_root_size(F.col("class")).alias("root"), "words"))).alias("sizes"))
    )
    least_root = F.col("sizes")[0]["root"]
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.nullif("source_size", F.lit(0)))
    low = F.when(wanted < 1, F.log(wanted) / least_root).otherwise(F.lit(0.0))
    high = F.when(wanted < 1, F.lit(0.0)).otherwise(F.log(F.lit(cap)) / least_root)

    def summed(of) -> Column:
        return F.aggregate("sizes", F.lit(0.0), lambda total, x: total + of(x))

    def step(state: Column, _: Column) -> Column:
        tilt = state["tilt"]
        taken = summed(lambda x: x["words"] * _rate(tilt, x["root"], cap))
        slope = summed(lambda x: F.when(
            F.exp(tilt * x["root"]) < cap, x["words"] * x["root"] * F.exp(tilt * x["root"])
        ).otherwise(0.0))
        low = F.when(taken < F.col("target"), tilt).otherwise(state["low"])
        high = F.when(taken < F.col("target"), state["high"]).otherwise(tilt)
        newton = tilt + (F.col("target") - taken) / slope
        inside = (slope > 0) & (newton > low) & (newton < high)
        return F.struct(
            F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high")
        )

    start = F.struct(((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda state: state["tilt"])
    return targets.join(histogram, targets["source"].eqNullSafe(histogram["source"]), "left").select(
        targets["source"], "source_size", "target", solved.alias("tilt")
    )


def _draw() -> Column:
    return (F.pmod(F.xxhash64("id", "size", F.lit("mix")), F.lit(2**40)) + 0.5) / float(2**40)


def _fraction() -> Column:
    return F.col("rate") - F.floor("rate")


def _order() -> Column:
    """Place in line for one more copy: the draw over the fraction; null if there is none."""
    return F.when(_fraction() > 0, _draw() / _fraction())


def _bin() -> Column:
    return F.least(F.floor(_order() * ORDER_BINS), F.lit(8 * ORDER_BINS)).cast("int")


def _last() -> Column:
    return F.struct("size", _draw().alias("draw"), "id")


def with_rates(rows: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """``rows(source, size, ...)`` with the columns of ``sources`` and their ``rate``."""
    rate = (
        F.when(F.col("size") == 0, F.lit(1.0))
        .when(F.col("target") >= F.col("source_size") * cap, F.lit(cap))
        .otherwise(_rate(F.col("tilt"), _root_size(_size_class(F.col("size"))), cap))
    )
    known = sources.withColumnRenamed("source", "known_source")
    return rows.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source").withColumn("rate", rate)


def source_limits(rows: DataFrame, tilts: DataFrame, cap: float) -> DataFrame:
    """``tilts`` with what decides the whole copies of each document of a source.

    Each document gets the whole part of its rate. The rest of the target goes to one more
    copy of documents in ascending order of ``draw / fraction`` (sequential Poisson
    sampling: the fraction is the chance of it) while they fit. The last of them is found
    from sums over ``ORDER_BINS`` bins of that order and the rows of a single bin: those
    before the bin ``edge`` and those in it up to ``limit`` get the copy. Two ``closing``
    documents, the largest that still fit, then fill most of the gap that is left.
    """
    rated = with_rates(rows.where("size > 0"), tilts, cap)
    bins = rated.groupBy("source", _bin().alias("bin")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.floor("rate")).alias("whole"), F.max("target").alias("target")
    )
    source = Window.partitionBy("source")
    until = F.sum(F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)).over(source.orderBy("bin"))
    room = F.col("target") - F.sum("whole").over(source)
    edges = (
        bins.withColumns({"until": until, "room": room})
        .where(F.col("bin").isNotNull() & (F.col("until") > F.col("room")))
        .groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("room") - F.col("until") + F.col("words")).alias("left"))).alias("edge"))
    )
    limits = _attach(tilts, edges)

    place = F.struct(_order().alias("order"), F.col("id"), F.col("size"))
    in_edge = with_rates(rows.where("size > 0"), limits, cap).where(_bin() == F.col("edge.bin")).withColumn("place", place)
    taken = F.sum("size").over(source.orderBy("place"))
    limits = _attach(limits, in_edge.withColumn("taken", taken).where(F.col("taken") <= F.col("edge.left")).groupBy("source").agg(
        F.max("place").alias("limit")
    )).withColumn("closing", F.array().cast("array<struct<size:bigint,draw:double,id:" + rows.schema["id"].dataType.simpleString() + ">>"))

    for _ in range(2):
        decided = with_rates(rows.where("size > 0"), limits, cap).withColumn("copies", copies())
        gaps = _attach(limits, decided.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")))
        open_rows = with_rates(rows.where("size > 0"), gaps, cap).where((copies() < F.col("rate")) & (F.col("size") <= F.col("gap")))
        limits = _attach(limits, open_rows.groupBy("source").agg(F.max(_last()).alias("more"))).withColumn(
            "closing", F.when(F.col("more").isNull(), F.col("closing")).otherwise(F.array_append("closing", F.col("more")))
        ).drop("more", "gap")
    return stored(limits)


def _attach(sources: DataFrame, found: DataFrame) -> DataFrame:
    """``sources`` with the columns of ``found``, null for sources that it lacks."""
    found = found.withColumnRenamed("source", "found_source")
    return stored(sources.join(found, F.col("source").eqNullSafe(F.col("found_source")), "left").drop("found_source"))


def copies() -> Column:
    """How often the mix takes a row ``id, size`` with a rate and its source's limits."""
    place = F.struct(_order().alias("order"), F.col("id"), F.col("size"))
    in_line = F.col("edge").isNull() | (_bin() < F.col("edge.bin")) | (
        (_bin() == F.col("edge.bin")) & F.coalesce(place <= F.col("limit"), F.lit(False))
    )
    one_more = (F.col("size") > 0) & (_fraction() > 0) & (in_line | F.exists("closing", lambda row: row == _last()))
    return (F.floor("rate") + F.when(one_more, 1).otherwise(0)).cast("long")


def solve_mix(
    rows: DataFrame, weights: tuple[float, ...], share: float, cap: float
) -> DataFrame:
    """Targets, tilts and limits of each source of ``rows(id, source, size)``."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    tilts = stored(source_tilts(rows, source_targets(sizes, weights, share, cap), cap))
    return source_limits(rows, tilts, cap)


def sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    share: float = 1.0,
    cap: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``id_col, source, size, source_size, target, rate, copies``.

    ``size`` is the number of words (null text: 0), ``copies`` how often the mix takes
    the document, at most ``cap`` times rounded up. See :func:`source_targets` for how
    ``weights``, ``share`` and ``cap`` set the targets. Null is a source of its own. A
    document without words is taken once, as it uses nothing of a target, and a source
    without words has the target 0. The draws come from a hash of id and size, so reruns
    agree; rows that repeat id, size and source are taken alike, which may carry their
    source past its target by one of them. An empty table gives an empty result.
    """
    rows = sized(docs, id_col, text_col, source_col)
    mixed = with_rates(rows, solve_mix(rows, weights, share, cap), cap)
    return mixed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", copies().alias("copies"))


def take_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    share: float = 1.0,
    cap: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as :func:`mix_sources` takes it.

    Whether a row is taken follows from the row and its source's limits, so texts stay
    where they are.
    """
    limits = solve_mix(sized(docs, id_col, text_col, source_col), weights, share, cap)
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
    )
    return (
        with_rates(row, limits, cap)
        .select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))))
        .select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
    )
