"""Mix sources to target weights by entropy balancing, with DataFrame operations only.

Every document gets a rate, the number of copies the mix should hold of it on
average. Among all rates that meet a source's word target, entropy balancing takes
those closest to 1 in relative entropy: rate = exp(tilt * size), capped at the most
copies allowed. The tilt of each source is the root of its convex dual, found by
Newton steps; each step is one aggregation over the counts of documents by source
and size.

Rates become whole copies by sequential Poisson rounding: the whole part is kept,
and the fractions compete for one more copy by ``hash / fraction``. A cut for each
source ends the competition where its words meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"
#: Newton stops when every source is this close to its target, or after so many steps.
CLOSE, STEPS = 1e-4, 40
#: The cut is first found among so many slices of the competition, then inside one.
SLICES = 4096


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, n): all words shared by weight, at most ``most_copies`` times a size.

    Sources in code point order, null last, weigh ``weights`` in turn. Words above
    a cap are shared again among the rest, so in the end each source has its cap or
    one common level times its weight. The level follows from running sums over the
    sources, ordered by how early they reach their cap.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    everyone = Window.partitionBy(F.lit(0))
    order = everyone.orderBy("fills_at", F.col("source").asc_nulls_last())
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((number - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(most_copies))
              .withColumn("fills_at", F.col("cap") / F.col("weight")))
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    fits = F.col("level") <= F.col("fills_at")
    common = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("turn"))).over(everyone)
    return (ranked.withColumns({"level": level, "turn": F.row_number().over(order)})
            .withColumn("target", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "n", "target"))


def _rate(size: Column, most_copies: int) -> Column:
    tilted = F.least(F.lit(float(most_copies)), F.exp(F.least(F.lit(50.0), F.col("tilt") * size / F.col("mean_size"))))
    return F.when(F.col("target") >= F.col("source_size") * (most_copies - 1e-9), F.lit(float(most_copies))).otherwise(tilted)


def _balanced(counts: DataFrame, goals: DataFrame, most_copies: int) -> DataFrame:
    """Add the ``tilt`` of each source to ``goals``."""
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    state = goals.withColumns({
        "mean_size": F.greatest(F.col("source_size") / F.col("n"), F.lit(1e-9)),
        "low": F.when(ratio < 1, -200.0).otherwise(0.0), "high": F.when(ratio < 1, 0.0).otherwise(200.0),
        "tilt": F.lit(0.0), "off": F.lit(1.0)})
    columns = state.columns
    for _ in range(STEPS):
        rate = _rate(F.col("size"), most_copies)
        joined = counts.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
        slope = F.when(rate < most_copies, rate * F.col("size") * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = joined.groupBy(*(c for c in columns if c != "off")).agg(F.sum(F.col("docs") * rate * F.col("size")).alias("taken"), F.sum(F.col("docs") * slope).alias("slope"))
        over = F.col("taken") - F.col("target")
        bounded = sums.withColumns({"off": F.abs(over) / F.greatest("target", F.lit(1.0)), "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - over / F.col("slope")
        inside = F.coalesce((step > F.col("low")) & (step < F.col("high")), F.lit(False))
        moved = F.when(F.col("off") < CLOSE, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = written(bounded.withColumn("tilt", moved).select(*columns), "mix-tilts")
        if (state.where("target < source_size * 2.999999").agg(F.max("off")).first()[0] or 0) < CLOSE:
            break
    return state.drop("low", "high", "off")


def _turn(size: Column, chance: Column, most_copies: int) -> tuple[Column, Column]:
    """Whole copies of a rate, and the place of its fraction in the competition (null: none)."""
    rate = _rate(size, most_copies)
    fraction = rate - F.floor(rate)
    return F.floor(rate).cast("long"), F.when((fraction > 1e-9) & (size > 0), chance / fraction)


def _chance(docs: DataFrame) -> Column:
    return (F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 52)) + 1) / float(1 << 52)


def fit(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source): source, source_size, n, target, mean_size, tilt, cut.

    One row for each source. Texts that are null or empty have size 0 and take no
    part in the competition. An empty table gives no rows.
    """
    sized = written(docs.select("source", words(docs["text"]).alias("size"), _chance(docs).alias("chance")), "mix-sizes")
    counts = written(sized.groupBy("source", "size").agg(F.count("*").alias("docs")), "mix-counts")
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("n"))
    plan = _balanced(counts, written(targets(sizes, weights, most_copies), "mix-targets"), most_copies)
    whole, place = _turn(F.col("size"), F.col("chance"), most_copies)
    turns = (sized.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
             .select("source", "size", "target", whole.alias("whole"), place.alias("place"))
             .withColumn("slice", F.coalesce(F.floor(F.col("place") / (1 + F.col("place")) * SLICES), F.lit(-1)).cast("int")))
    slices = turns.groupBy("source", "slice").agg(F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("kept"), F.sum(F.when(F.col("slice") >= 0, F.col("size")).otherwise(0)).alias("more"))
    by_source = Window.partitionBy("source")
    before = F.coalesce(F.sum("more").over(by_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    crossed = (slices.withColumn("left", F.col("target") - F.sum("kept").over(by_source) - before)
               .where((F.col("slice") >= 0) & (F.col("left") > 0) & (F.col("more") >= F.col("left")))
               .select(F.col("source").alias("of"), F.col("slice").alias("at"), "left"))
    inside = turns.join(crossed, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("slice")))
    running = inside.withColumn("sum", F.sum("size").over(by_source.orderBy("place")))
    # the last place that still brings the source closer to its target
    closer = running.where(F.col("sum") - F.col("left") <= F.col("size") / 2).groupBy("source").agg(F.max("place").alias("found"))
    edges = crossed.join(closer, F.col("of").eqNullSafe(F.col("source")), "left").select("of", F.coalesce("found", F.col("at") / (SLICES - F.col("at"))).alias("edge"))
    # sources whose fractions never reach the target take all of them, or none if whole copies exceed it
    totals = slices.groupBy("source").agg((F.first("target") - F.sum("kept")).alias("left")).select(F.col("source").alias("with"), "left")
    cut = F.coalesce("edge", F.when(F.col("left") > 0, F.lit(float("inf"))).otherwise(-1.0)).alias("cut")
    found = plan.join(edges, F.col("of").eqNullSafe(F.col("source")), "left").join(totals, F.col("with").eqNullSafe(F.col("source")), "left")
    return written(found.select(*plan.columns, cut), "mix-plan")


def apply(docs: DataFrame, plan: DataFrame, most_copies: int = 3) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with size, source_size, target, rate and copies.

    Rows that agree in id, text and source share one decision, so reruns agree.
    """
    row = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)))
    sized = docs.select(row.alias("row"), docs["source"].alias("of"), words(docs["text"]).alias("size"), _chance(docs).alias("chance"))
    whole, place = _turn(F.col("size"), F.col("chance"), most_copies)
    copies = whole + F.coalesce(place <= F.col("cut"), F.lit(False)).cast("long")
    return sized.join(plan, F.col("of").eqNullSafe(F.col("source"))).select("row", "size", "source_size", "target", _rate(F.col("size"), most_copies).alias("rate"), copies.alias("copies"))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it, with its columns."""
    taken = apply(docs, plan).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)))
