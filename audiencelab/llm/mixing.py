"""Mix sources to target weights by entropy balancing.

Each source gets a target of words. Documents get expected copies (rates) that
stay as close to even as the targets allow: the entropy-balancing solution
``cap / (1 + exp(-tilt * size / mean size))``, with one tilt per source. The
tilts solve the convex dual by Newton steps, each one aggregation over the
table of document counts per source and size. Rates are then rounded to whole
copies with a reproducible draw per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import stored, uniform, unpacked
from audiencelab.operators.ranking import with_global_rank
from audiencelab.sources.tables import read_table

WEIGHTS = (3, 1, 2)
PHASES = 32


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """``(source, source_size, n, target)``: each source's words and the words wanted of it.

    Sources take the weights in turn, in code point order with null last, and
    share ``share`` times all words. A target stops at ``cap`` times its
    source's words; what it leaves is shared by weight among the others. With
    a common level L, a target is ``min(cap * size, L * weight)``; L rises
    until the targets add up, and each step fixes the sources found full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = with_global_rank(per_source, F.col("source").asc_nulls_last(), name="place")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    table = stored(place.select("source", "source_size", "n", turn.alias("weight")), "mix-sources")
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = -1.0, F.lit(cap) * F.col("source_size")
    while True:
        is_full = full <= F.lit(level) * F.col("weight")
        rest, taken = table.agg(F.sum(F.when(~is_full, F.col("weight"))), F.sum(F.when(is_full, full))).first()
        higher = (total - (taken or 0.0)) / rest if rest else float("inf")
        if higher <= level:
            break
        level = higher
    return table.select("source", "source_size", "n", F.least(full, F.lit(level) * F.col("weight")).alias("target"))


def _rate(cap: float) -> Column:
    """Expected copies of a document; a source wanted in full has a null tilt, one without words leaves its documents as they are."""
    pull = F.col("tilt") * F.coalesce(F.try_divide(F.col("size") * F.col("n"), F.col("source_size")), F.lit(0.0))
    return F.coalesce(F.lit(cap) / (1 + F.exp(-pull)), F.lit(cap))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-4) -> DataFrame:
    """``targets`` with the ``tilt`` of each source at which its expected words meet its target.

    The expected words rise with the tilt and bend one way on each side of
    zero, so Newton steps from zero approach the solution without passing it.
    """
    counts = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-histogram")
    free = (F.col("target") < F.lit(cap * (1 - tolerance)) * F.col("source_size")) | (F.col("source_size") == 0)
    state = stored(targets.withColumn("tilt", F.when(free, F.lit(0.0))), "mix-tilts")
    while True:
        there = state.select(F.col("source").alias("of"), "source_size", "n", "tilt")
        share = _rate(cap) / cap
        got = (
            counts.join(there, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(F.col("docs") * F.col("size") * share * cap).alias("got"),
                F.sum(F.try_divide(F.col("docs") * F.col("size") ** 2 * F.col("n"), F.col("source_size")) * share * (1 - share) * cap).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("got")
        state = stored(
            state.join(got, F.col("source").eqNullSafe(F.col("of"))).select(
                *targets.columns,
                (F.col("tilt") + F.coalesce(F.try_divide(gap, F.col("slope")), F.lit(0.0))).alias("tilt"),
                F.when(F.col("tilt").isNotNull(), F.try_divide(F.abs(gap), F.col("source_size"))).alias("gap"),
            ),
            "mix-tilts",
        )
        if (state.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            return state.drop("gap")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: int = 2,
                size: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    ``docs`` needs ``source`` and, unless ``size`` is given, ``text``. Every
    row keeps its place; repeated rows get the same number of copies, null
    and empty texts have size 0 and take nothing of the target, a null source
    is a source of its own, and an empty table stays empty. Copies never
    exceed ``cap``.

    Each document rounds its rate up or down by its own reproducible draw. All
    draws of a source are shifted by one of ``PHASES`` offsets, the one that
    brings its words nearest to the target, so that small sources meet theirs. A
    source can miss its target by up to half its longest document, since copies
    are whole.
    """
    counted = docs.select(F.expr("struct(*)").alias("row"), (word_count(F.col("text")) if size is None else size.cast("long")).alias("size"))
    sized = counted.select("row", F.col("row.source").alias("source"), "size", uniform("row", seed=seed).alias("draw"))
    sizes = stored(sized.select("source", "size", "draw"), "mix-sizes")
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, float(cap)), float(cap))

    def copies(phase: Column) -> Column:
        return F.floor(_rate(float(cap)) + (F.col("draw") + phase) % 1)

    tilts = tilts.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    shifts = [k / PHASES for k in range(PHASES)]
    sums = sizes.join(tilts, same).groupBy("of", "source_size", "n", "target", "tilt").agg(
        *[F.sum(F.col("size") * copies(F.lit(x))).alias(f"_{k}") for k, x in enumerate(shifts)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(x).alias("shift")) for k, x in enumerate(shifts)]))
    phases = stored(sums.select("of", "source_size", "n", "target", "tilt", nearest["shift"].alias("phase")), "mix-phases")
    mixed = sized.join(phases, same).withColumn("copies", copies(F.col("phase")).cast("int"))
    mixed = mixed.withColumn("taken", F.col("size") * F.col("copies"))
    return unpacked(mixed, "size", "source_size", "target", "copies", "taken")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy of each document; documents with no copies go."""
    return mixed.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document enter a mix whose sources follow the weights 3, 1, 2."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(stored(docs, "mix-documents"), size=F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
