"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, again and again up to a
number of repeats.  A document's virtual finish time is the words its source
has sent by then, divided by the source's target; sending in order of finish
time gives every source its share at any moment, and the mix ends where the
whole budget is used up.

Within one source a finish time grows with the document's place in the
shuffled order, so the cut is one place per source and repeat.  The work is
done on (source, place, size) alone; whole documents are only filtered, never
sorted or shuffled, and a source that holds most rows is split by ranges of
places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
REPEATS = 2
RANGE_BITS = 12          # each source's shuffled order is cut into 2^12 ranges
TIME_STEPS = 4096        # finish times are cut into this many steps per search round
BROADCAST_SOURCES = 500_000  # most sources whose cuts are sent to all tasks
SOURCE_PARTS = 256       # beyond that, every source meets its cuts in this many parts
FINAL_ROWS = 5_000       # search ends in a range with no more finish times than this


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Adds `target` to (source, source_size), one row per source.

    Sources in code point order, NULL last, weigh `weights` in turn and share
    `budget_share` times all sizes by weight.  No target exceeds `repeats`
    times its source; what a source cannot use is shared by the others, again
    by weight.  So all targets below their bound have the same level of words
    per unit of weight; it lies behind the last source, in order of
    bound / weight, that the budget can fill up."""
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")).cast("double"))
    bound = F.col("source_size") * F.lit(float(repeats))
    up_to = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    filled = (weighed.withColumn("bound", bound).withColumn("ratio", bound / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(budget_share))
              .withColumn("used", F.sum("bound").over(up_to))
              .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(up_to))
              .withColumn("full", F.col("used") + F.col("ratio") * F.col("open") <= F.col("budget")))
    level = F.coalesce(
        F.max_by(F.when(F.col("open") > 0, (F.col("budget") - F.col("used")) / F.col("open"))
                 .otherwise(F.lit(float("inf"))), F.when(F.col("full"), F.struct("ratio", "source"))).over(everything),
        F.col("budget") / F.sum("weight").over(everything))
    return (filled.withColumn("level", level)
            .select("source", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target")))


def _cut(times: DataFrame, budget: float) -> float:
    """The largest finish time up to which all sizes together fit `budget`.

    Every round sums the sizes by steps of time and goes on within the step
    where the budget runs out."""
    low, high, rows = times.select(F.min("finish"), F.max("finish"), F.count(F.lit(1))).first()
    if not rows:
        return 0.0
    before = 0
    while rows > FINAL_ROWS and high > low:
        width = (high - low) / TIME_STEPS
        inside = times.where(F.col("finish").between(low, high))
        steps = (inside.groupBy(F.floor((F.col("finish") - low) / width).alias("step"))
                 .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"), F.min("finish").alias("low"),
                      F.max("finish").alias("high")))
        total = F.sum("size").over(Window.orderBy("step")) + F.lit(before)
        crossing = (steps.withColumn("total", total).where(F.col("total") > budget).orderBy("step")
                    .select("low", "high", "rows", F.col("total") - F.col("size")).first())
        if crossing is None:
            return high
        if crossing[:2] == (low, high):
            break
        low, high, rows, before = crossing
    last = (times.where(F.col("finish").between(low, high)).groupBy("finish").agg(F.sum("size").alias("size"))
            .withColumn("total", F.sum("size").over(Window.orderBy("finish")) + F.lit(before))
            .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
    return last if last is not None else low - abs(low) * 1e-15 - 1e-300


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id", size: Column | None = None,
        weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, repeats: int = REPEATS,
        seed: int = 17) -> DataFrame:
    """`docs` with `mix_source_size` and `mix_target` (words of the row's
    source and its target) and `mix_copies`: how often the mix takes the row,
    from 0 to `repeats`.  `size` defaults to the words of column `text`.

    The order of documents follows from `key` and `seed` alone, so reruns
    agree.  NULL sources form one source; NULL and empty texts have size 0
    and come along with their neighbours in the order; rows that repeat a key
    are taken together.  Columns of `docs` with the names of the new ones are
    replaced; all others pass through."""
    docs = docs.drop("mix_source_size", "mix_target", "mix_copies")
    free = "_" * (1 + max(map(len, docs.columns)))  # begins no name of `docs`
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.lit(seed), F.col(key))
    spans = F.shiftrightunsigned(place, 64 - RANGE_BITS)
    sizes = docs.select(F.col(source).alias("source"), place.alias("place"), spans.alias("span"),
                        (word_count(F.col("text")) if size is None else size).alias("size")).checkpoint()
    by_span = sizes.groupBy("source", "span").agg(F.sum("size").alias("span_size")).checkpoint()
    targets = source_targets(by_span.groupBy("source").agg(F.sum("span_size").alias("source_size")),
                             weights, budget_share, repeats).checkpoint()
    earlier = Window.partitionBy("b.source").orderBy("b.span").rowsBetween(Window.unboundedPreceding, -1)
    b, t = by_span.alias("b"), targets.where("target > 0").alias("t")
    # One row per source and span, so that a source with most rows stays split.
    spans_sent = (b.join(t, F.col("b.source").eqNullSafe(F.col("t.source")))
                  .select("b.source", "b.span", "source_size", "target",
                          F.coalesce(F.sum("span_size").over(earlier), F.lit(0)).alias("offset")))
    # Signed places keep their order within a span, whose leading bits are equal.
    within = Window.partitionBy("source", "span").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    sent = (sizes.groupBy("source", "span", "place").agg(F.sum("size").alias("size"))
            .withColumn("sum", F.sum("size").over(within)))
    s, o = sent.alias("s"), spans_sent.alias("o")
    times = (s.join(o, F.col("s.source").eqNullSafe(F.col("o.source")) & (F.col("s.span") == F.col("o.span")))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .select("s.source", "s.span", "s.place", "s.size", "copy",
                     ((F.col("offset") + F.col("sum") + F.col("copy") * F.col("source_size")) / F.col("target"))
                     .alias("finish"))).checkpoint()
    budget = (targets.agg(F.sum("target")).first()[0] or 0.0) * (1 + 1e-12)
    end = _cut(times, budget)
    order = F.struct("span", "place")
    cuts = (times.where(F.col("finish") <= F.lit(end)).groupBy("source", "copy").agg(F.max(order).alias("last"))
            .groupBy("source").agg(F.collect_list("last").alias("cuts")))
    c, t = cuts.alias("c"), targets.alias("t")
    plan = (t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select(F.col("t.source").alias(f"{free}source"), F.col("source_size").alias("mix_source_size"),
                    F.col("target").alias("mix_target"), F.col("cuts").alias(f"{free}cuts")))
    # With few sources no document moves.  Of very many, one may still hold most rows.
    parts = 1 if targets.count() <= BROADCAST_SOURCES else SOURCE_PARTS
    plan = plan.withColumn(f"{free}part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    plan = F.broadcast(plan) if parts == 1 else plan
    taken = F.size(F.filter(f"{free}cuts", lambda last: F.struct(spans.alias("span"), place.alias("place")) <= last))
    return (docs.join(plan, docs[source].eqNullSafe(plan[f"{free}source"]) & (F.pmod(place, F.lit(parts)) == plan[f"{free}part"]))
            .withColumn("mix_copies", F.when(F.col(f"{free}cuts").isNull(), 0).otherwise(taken))
            .drop(f"{free}source", f"{free}cuts", f"{free}part"))
