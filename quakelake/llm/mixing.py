"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its
documents should get. Its whole part is given to all of them; the fraction is a
probability of one copy more. Documents are taken in pairs: words' worth of
probability moves from one to the other, in a random direction that keeps both
expectations, until one of the two is certain to be in or out. The other goes
on to meet the next document.

Pairs meet inside small random groups first, then the documents left over meet
in groups of the next level, and so on: a reduction tree in which no group
grows with the data. A source's documents are reduced by size class, which
leaves at most one undecided document per power of two; these are settled from
the longest to the shortest so that the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.tables import stored
from quakelake.session import read_table

#: The weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents that meet in one group of the reduction tree, on average.
FAN_IN = 128


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Each source's share of all words.

    ``sizes`` has a row (source, size) per document. Targets follow the weights
    but stop at ``max_copies`` times the source's size; what is cut off goes to
    the other sources by weight. Returns (source, source_size, target). There is
    one row per source, so the windows here sort a table of that length only.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = named.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    most = max_copies * F.col("source_size")
    # Sources are capped in the order of cap / weight, so the capped ones are the first few of that order.
    by_cap = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    sofar, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(sofar), F.lit(0))
    level = F.when(most / F.col("weight") >= left / F.sum("weight").over(onward), left / F.sum("weight").over(onward))
    levels = weighted.withColumn("own_level", level).withColumn("level", F.first("own_level", ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return levels.select("source", "source_size", F.least(most, F.coalesce("level", F.lit(float("inf"))) * F.col("weight")).cast("double").alias("target"))


def _chance(seed: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / float(1 << 40)


def _meet(state: Column, one: Column, seed: int) -> Column:
    """The undecided document of ``state`` meets ``one``; see the module's text."""
    held = state["open"]
    # Words that can move to each of the two before one of them reaches 0 or 1.
    to_one = F.least(held["size"] * held["p"], one["size"] * (1 - one["p"]))
    to_held = F.least(held["size"] * (1 - held["p"]), one["size"] * one["p"])
    give = _chance(seed, held["doc"], one["doc"]) * (to_one + to_held) < to_held
    moved = F.when(give, to_one).otherwise(-to_held)

    def settled(p: Column) -> Column:
        return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)

    return F.struct(settled(held["p"] - moved / held["size"]).alias("held_p"), settled(one["p"] + moved / one["size"]).alias("one_p"))


def _reduce(group: Column, seed: int) -> Column:
    """Settle all but at most one document of an array; returns (done, open)."""
    kind = "struct<doc:bigint,size:bigint,p:double>"
    none = F.lit(None).cast(kind)

    def step(state: Column, one: Column) -> Column:
        def after(ps: Column) -> Column:
            held = F.struct(state["open"]["doc"].alias("doc"), state["open"]["size"].alias("size"), ps["held_p"].alias("p"))
            other = F.struct(one["doc"].alias("doc"), one["size"].alias("size"), ps["one_p"].alias("p"))
            held_done, other_done = ps["held_p"].isin(0.0, 1.0), ps["one_p"].isin(0.0, 1.0)
            done = F.when(held_done & other_done, F.array(held, other)).when(held_done, F.array(held)).otherwise(F.array(other))
            return F.struct(F.concat(state["done"], done).alias("done"), F.when(held_done & other_done, none).when(held_done, other).otherwise(held).alias("open"))

        # A one-element transform names the outcome of the meeting, so it is computed once.
        met = F.transform(F.array(_meet(state, one, seed)), after)[0]
        return F.when(state["open"].isNull(), F.struct(state["done"].alias("done"), one.alias("open"))).otherwise(met)

    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), none.alias("open"))
    return F.aggregate(group, start, step)


def copies(spark: SparkSession, sizes: DataFrame, seed: int = 11, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has a row (doc_id, source, size) per document. Returns (doc_id,
    source, size, rows, source_size, target, copies), one row per distinct
    (doc_id, source, size); ``rows`` says how many rows of ``sizes`` it stands for, and
    all of them get the same number of copies. Documents without words get none.
    """
    whole = stored(spark, sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mixing/sizes")
    targets = stored(spark, source_targets(whole.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, max_copies), "mixing/targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_copies)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rated = whole.join(targets, whole["source"].eqNullSafe(targets["source"])).select("doc_id", whole["source"], "size", "rows", "source_size", "target", rate.alias("rate"))
    fraction = F.col("rate") - F.floor("rate")
    undecided = rated.filter((F.col("size") > 0) & (fraction > 0)).select(
        F.xxhash64("source").alias("source_key"),
        F.floor(F.log2(F.col("size") * F.col("rows"))).cast("int").alias("class"),
        F.struct(F.xxhash64("doc_id", "source", "size").alias("doc"), (F.col("size") * F.col("rows")).alias("size"), fraction.alias("p")).alias("one"),
    )
    taken, level, place = None, 0, F.xxhash64(F.lit(seed), F.col("one.doc"))
    remaining = undecided.count()
    while remaining > 0:
        # Groups are drawn anew at every level; the last level has one group per source and class.
        groups = max(1, -(-remaining // FAN_IN)) if level < 12 else 1
        reduced = stored(
            spark,
            undecided.groupBy("source_key", "class", F.pmod(place, F.lit(groups)).alias("group"))
            .agg(F.sort_array(F.collect_list("one")).alias("all"))
            .select("source_key", "class", _reduce(F.col("all"), seed + level).alias("r")),
            "mixing/reduced",
        )
        done = reduced.select(F.explode("r.done").alias("one")).filter("one.p = 1").select("one.doc")
        taken = done if taken is None else taken.union(done)
        undecided = reduced.filter("r.open is not null").select("source_key", "class", F.col("r.open").alias("one"))
        remaining, level = undecided.count(), level + 1
        if groups == 1:
            break
    if taken is not None:
        taken = taken.union(_last(undecided))
    else:
        taken = spark.createDataFrame([], "doc long")
    chosen = F.when(F.col("doc").isNotNull(), 1).otherwise(0)
    return (
        rated.withColumn("key", F.xxhash64("doc_id", "source", "size"))
        .join(taken, F.col("key") == F.col("doc"), "left")
        .select("doc_id", "source", "size", "rows", "source_size", "target", F.when(F.col("size") > 0, F.floor("rate") + chosen).otherwise(0).cast("int").alias("copies"))
    )


def _last(undecided: DataFrame) -> DataFrame:
    """Settle the one document left per source and size class, longest first.

    A document is taken if it fits into the words still due, or if the shorter
    ones together would fall further short than it goes beyond."""
    due = F.aggregate("all", F.lit(0.0), lambda total, x: total + x["size"] * x["p"])
    total = F.aggregate("all", F.lit(0).cast("long"), lambda total, x: total + x["size"])
    start = F.struct(due.alias("due"), total.alias("shorter"), F.array().cast("array<bigint>").alias("taken"))

    def step(state: Column, one: Column) -> Column:
        shorter = state["shorter"] - one["size"]
        take = (one["size"] <= state["due"]) | (state["due"] - shorter > one["size"] - state["due"])
        return F.struct(
            (state["due"] - F.when(take, one["size"]).otherwise(0)).alias("due"),
            shorter.alias("shorter"),
            F.concat(state["taken"], F.when(take, F.array(one["doc"])).otherwise(F.array().cast("array<bigint>"))).alias("taken"),
        )

    longest_first = F.sort_array(F.collect_list(F.struct(F.col("one.size").alias("size"), F.col("one.doc").alias("doc"), F.col("one.p").alias("p"))), asc=False)
    return undecided.groupBy("source_key").agg(longest_first.alias("all")).select(F.explode(F.aggregate("all", start, step)["taken"]).alias("doc"))


def mix_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its size in words, its source's size and
    target, and the words that the mix takes from it, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Null
    sources are one source, the last. Null and blank texts have size 0.
    """
    found = copies(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed rows of ``docs``: each as often as the mix takes it, with all its columns."""
    keyed = docs.withColumns({"_mix_size": word_count(F.col("text"))})
    found = copies(spark, keyed.select("doc_id", "source", F.col("_mix_size").alias("size"))).filter("copies > 0")
    found = found.select(F.col("doc_id").alias("_mix_doc"), F.col("source").alias("_mix_source"), F.col("size").alias("_mix_words"), F.col("copies").alias("_mix_copies"))
    same = keyed["doc_id"].eqNullSafe(found["_mix_doc"]) & keyed["source"].eqNullSafe(found["_mix_source"]) & (keyed["_mix_size"] == found["_mix_words"])
    return keyed.join(found, same).select(*[keyed[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("_mix_copy")).drop("_mix_copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_report(spark, read_table(spark, tables_dir, "documents"))
