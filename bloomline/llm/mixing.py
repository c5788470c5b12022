"""Mix sources to target token shares by entropy balancing.

Of all document rates that meet every source's token target and its cap, the
balanced ones stay closest to taking each document once, by relative
entropy. A document counts there by its words over their logarithm, so that
length has a say without deciding alone. The dual of that problem is convex,
with one multiplier per source, and its solution tilts each document
exponentially: rate = exp(multiplier * log length), at most the cap. The
documents are summed up by source and log length in one pass; guarded
Newton steps then solve all sources side by side. The rates become whole
copies, longest documents first, and short documents make up what the
rounding of long ones leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_positions, running_total
from ..session import cut_lineage
from .exchange import saved
from .rows import ROW, with_row_keys

NEWTON_STEPS = 60
STEEPEST = 60.0  # multipliers beyond this make no difference
CLASSES_PER_E = 64  # log lengths are rounded to this part
UNIT = 1 << 20  # rates are whole numbers of this part, so that their sums don't depend on the order


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def log_length(size: Column) -> Column:
    return F.round(F.log1p(size) * CLASSES_PER_E) / CLASSES_PER_E


def _targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Add each source's target: its weighted share of ``share`` times all tokens, at most ``cap`` times its own."""
    ranked = global_positions(sources, [F.col("source").asc_nulls_last()], "__rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__rank") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.withColumn("__weight", weight))
    room = F.col("source_size") * cap
    level, total = 0.0, None
    while True:  # each pass settles the sources that reach their cap
        full = F.col("__weight") * level >= room
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("__weight")))).first()
        total = share * (row[0] or 0)
        higher = (total - (row[1] or 0.0)) / row[2] if row[2] else level
        if higher <= level * (1 + 1e-12):
            return ranked.withColumn("target", F.least(room, F.col("__weight") * level)).drop("__rank", "__weight")
        level = higher


def multiplier(classes: Column, target: Column, cap: float) -> Column:
    """The tilt at which a source's words meet ``target``: Newton steps, halved where they leave the range known to hold it.

    ``classes``: array of (length: log length, words: all words of that class).
    """
    def step(now, _):
        def add(sums, c):
            words = c["words"] * F.exp(now["at"] * c["length"])
            full = words >= c["words"] * cap
            return F.struct((sums["words"] + F.when(full, c["words"] * cap).otherwise(words)).alias("words"),
                            (sums["slope"] + F.when(full, 0.0).otherwise(words * c["length"])).alias("slope"))

        start = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))

        def move(sums):
            over = sums["words"] > target
            low, high = F.when(over, now["low"]).otherwise(now["at"]), F.when(over, now["at"]).otherwise(now["high"])
            newton = now["at"] - F.try_divide(sums["words"] - target, sums["slope"])
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("at"))

        return F.transform(F.array(F.aggregate(classes, start, add)), move)[0]

    begin = F.struct(F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high"), F.lit(0.0).alias("at"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), begin, step)["at"]


def mix_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code point order (null last) have the given weights,
    repeating, and share ``share`` times all words; none gets more than
    ``cap`` times its own, and what that leaves goes to the others by
    weight. Returns the id, size (words; null text has none), source_size,
    target, rate, copies (whole, at most ``cap`` rounded up) and taken =
    copies * size. A source misses its target by about half of a short
    document, or by more only where no short ones are left to take or leave.
    Rows are judged one by one, equal ones too. The same input gives the
    same copies.
    """
    rows = saved(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                             F.xxhash64(text).alias("tie")), "document-sizes")
    classes = rows.where("size > 0").groupBy("source", log_length(F.col("size")).alias("length")).agg(F.sum("size").cast("double").alias("words"))
    classes = classes.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("length", "words"))).alias("classes"))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (_targets(sums, weights, share, cap).withColumnRenamed("source", "__source")
               .join(classes, F.col("__source").eqNullSafe(F.col("source")), "left").drop("source")
               .withColumn("tilt", F.when(F.col("target") > 0, multiplier(F.col("classes"), F.col("target"), cap))))
    sources = cut_lineage(sources.drop("classes"))
    tilted = F.least(F.exp(F.col("tilt") * log_length(F.col("size"))), F.lit(cap))
    rated = rows.join(sources, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "parts", F.round(F.coalesce(tilted, F.lit(0.0)) * UNIT).cast("long")).drop("__source", "tilt")
    last = [F.col("id"), F.col("tie")]
    summed = running_total(rated, [F.col("source").asc_nulls_last(), F.col("size").desc(), *last], "parts", "after")
    whole = lambda x: F.floor((x + UNIT // 2) / UNIT)
    copies = whole(F.col("after")) - whole(F.col("after") - F.col("parts"))
    rounded = saved(summed.withColumns({"copies": copies, "rate": F.col("parts") / UNIT}).drop("after", "parts"), "copies")
    return (_made_up(rounded, last, cap)
            .select(F.col("id").alias(doc_id), "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def _made_up(rounded: DataFrame, last: list[Column], cap: float) -> DataFrame:
    """One copy more or less of the shortest documents of each source, as many as bring its words to the target."""
    miss = (rounded.groupBy(F.col("source").alias("__source")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("miss")))
    able = F.when(F.col("miss") > 0, F.col("copies") + 1 <= cap).otherwise(F.col("copies") > 0) & (F.col("size") <= 2 * F.abs("miss"))
    open_ = (rounded.join(miss, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
             .withColumn("open", F.when(able, F.col("size")).otherwise(F.lit(0))))
    summed = running_total(open_, [F.col("source").asc_nulls_last(), F.col("size"), *last], "open", "through")
    start = summed.groupBy(F.col("source").alias("__source")).agg(F.min(F.col("through") - F.col("open")).alias("start"))
    reached = F.col("through") - F.col("start") - F.col("open") / 2 <= F.abs("miss")
    change = F.when((F.col("open") > 0) & reached, F.signum("miss").cast("long")).otherwise(F.lit(0))
    return (summed.join(start, F.col("source").eqNullSafe(F.col("__source"))).withColumn("copies", F.col("copies") + change))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each row as often as ``mix_copies`` takes it, whatever ids the rows have."""
    keyed = with_row_keys(docs)
    copies = mix_copies(keyed, doc_id=ROW, **options).where("copies > 0").select(ROW, F.col("copies").alias("__copies"))
    return (keyed.join(copies, ROW).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
