"""Mix sources to target weights.

Every document gets a hash-random key. Within a source, documents are taken in the
order of their keys until the source's budget of words is used up; a budget above
the source's size repeats all of it first. Prefix sums are made in two steps: over
ranges of the key, and inside the one range where the budget ends. So no source,
however large, is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import stored

MOST_REPEATS = 3
KEY_RANGES = 1024
WEIGHTS = (1, 2, 3)


def word_count(text: str) -> str:
    """SQL for the number of words between spaces and the controls 9 to 13; null has none."""
    return f"cast(coalesce(regexp_count({text}, '[^\\\\x20\\\\x09-\\\\x0D]+'), 0) as long)"


def targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, as ``target``.

    ``sources`` has ``source``, ``source_size`` and ``weight`` (above 0). All sizes
    together are shared by weight, but no source gives more than ``most_repeats``
    times its size; what it can't give is shared again among the others. That ends
    where one level, times its weight, is each remaining source's target: sources
    are filled up in the order of the level at which they reach their limit.
    """
    by_limit = Window.orderBy(F.expr(f"{most_repeats} * source_size / weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sources.select(
        "source", "source_size", "weight",
        F.sum("source_size").over(everything).alias("total"),
        F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum("source_size").over(before), F.lit(0)).alias("full_size"),
        F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("full_weight"),
    ).selectExpr("*", f"(total - {most_repeats}D * full_size) / (weights - full_weight) AS level")
    # The first source whose limit lies above its level, and all after it, stay under theirs.
    level = F.min(F.expr(f"if({most_repeats}D * source_size / weight >= level, struct(full_weight, level), null)"))
    return (ranked.withColumn("found", level.over(everything))
            .selectExpr("source", "source_size",
                        f"least({most_repeats}D * source_size, coalesce(found.level * weight, {most_repeats}D * source_size)) AS target"))


def cycle_weights(sources: DataFrame) -> DataFrame:
    """Weigh sources 1, 2, 3, repeating, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS) + 1))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; null is a source of its own, and
    null texts have size 0. ``taken`` is how many of the document's words the mix
    takes, repeats counted, so the words taken from a source sum to its target,
    rounded. The document at which a budget ends is taken in part. Reruns agree;
    repeated rows are told apart by nothing and are taken together or not at all,
    but for the one key at which a budget ends.
    """
    sized = stored(
        docs.selectExpr("doc_id", "source", f"{word_count('text')} AS size",
                        f"xxhash64(doc_id, {int(seed)}) AS mix_key")
        .withColumn("key_range", F.expr(f"pmod(mix_key, {KEY_RANGES})")), "mix-sizes")
    by_range = stored(sized.groupBy("source", "key_range").agg(F.sum("size").alias("size")), "mix-ranges")
    budgets = targets(cycle_weights(by_range.groupBy("source").agg(F.sum("size").alias("source_size"))))
    budgets = stored(budgets.selectExpr(
        "source", "source_size", "target",
        "if(source_size > 0, cast(floor(round(target) / source_size) as long), 0) AS epochs",
        "if(source_size > 0, cast(pmod(cast(round(target) as long), source_size) as long), 0) AS rest"), "mix-budgets")
    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (by_range.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumnRenamed("size", "range_size"))
    # The range in which a source's budget ends: ranges before it are taken whole.
    last = ranges.alias("r").join(budgets.alias("b"), F.expr("r.source <=> b.source")).where(
        "before <= rest AND rest < before + range_size").selectExpr("b.source", "key_range AS last_range", "rest - before AS left_over")
    plan = stored(budgets.alias("b").join(last.alias("l"), F.expr("b.source <=> l.source"), "left").selectExpr(
        "b.*", "coalesce(last_range, -1) AS last_range", "coalesce(left_over, 0) AS left_over"), "mix-plan")
    rows = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).selectExpr(
        "doc_id", "d.source", "size", "mix_key", "key_range", "source_size", "target", "epochs", "last_range", "left_over")
    inside = Window.partitionBy("source").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ending = (rows.where("key_range = last_range")
              .withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .withColumn("extra", F.expr("greatest(0, least(size, left_over - before))")))
    others = rows.where("key_range <> last_range").withColumn("extra", F.expr("if(key_range < last_range, size, 0)"))
    columns = ("doc_id", "size", "source_size", "target", "epochs * size + extra AS taken")
    return others.selectExpr(*columns).unionAll(ending.selectExpr(*columns))


def take(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken.

    Copies come as repeated rows, always with the whole text: the document at which a
    budget ends is taken if over half of its words, or exactly half, are within the budget. Documents of which nothing is
    taken go, rows without words among them. A null ``doc_id`` is a key like any other.
    """
    plan = (mix(docs, seed).where("taken > 0").groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
            .selectExpr("doc_id", "size", "cast(round(taken / size) AS int) AS copies").where("copies > 0"))
    same = F.expr(f"d.doc_id <=> p.doc_id AND {word_count('d.text')} = p.size")
    # The plan is hashed, so that whole texts need no sorting.
    return (docs.alias("d").join(plan.alias("p").hint("shuffle_hash"), same)
            .selectExpr("d.*", "explode(sequence(1, p.copies)) AS mix_copy").select(*(F.col(f"`{c}`") for c in docs.columns)))
