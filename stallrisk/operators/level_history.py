"""How each record's risk level changed from load to load.

A level depends on the record's answers and on two medians over the whole registry, which
every load moves. The medians of all loads come from counts that a load changes: its new
versions are added and the versions that they replace are taken away. No earlier state of the
registry is built again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.joins import join_small
from ..session import cut_lineage
from .prepare import PREPARE_INPUT, normalized_answers

_OTHER_FLAGS = [c for c in recipe.SCORED_FLAGS if c != "senior"]


def record_versions(survey: DataFrame, loads: DataFrame) -> DataFrame:
    """Each record's versions: record_id, the loads ``since`` .. ``until`` - 1 in which it
    holds (``until`` is null for the latest), whether the gender rule keeps it, and its
    ``rule``: the age and the points that count until the age is known (``age_known``)."""
    one = survey.select("record_id", "batch_id", *PREPARE_INPUT).dropDuplicates(["record_id", "batch_id"])
    answers = join_small(normalized_answers(one, carry=["batch_id"]), loads, ["batch_id"])
    known = F.col("age_parsed").isNotNull()
    points = sum((F.col(c) for c in _OTHER_FLAGS), (known & (F.col("age_parsed") > recipe.SENIOR_AGE)).cast("int"))
    return answers.select(
        "record_id", F.col("load").alias("since"),
        F.lead("load").over(Window.partitionBy("record_id").orderBy("load")).alias("until"),
        F.col("gender").isNotNull().alias("kept"), F.col("age_parsed").alias("age"),
        F.struct(known.alias("age_known"), points.cast("int").alias("points")).alias("rule"))


def counts_by_load(versions: DataFrame, value: str, n_loads: int) -> DataFrame:
    """(load, value, n): how many versions have each value after each load. Only changes are
    counted; running totals over a value's changes give the rest."""
    ends = F.array(F.struct(F.col("since").alias("load"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("load"), F.lit(-1).alias("change")))
    changes = (versions.select(F.col(value).alias("value"), F.inline(ends)).where("load IS NOT NULL")
               .groupBy("value", "load").agg(F.sum("change").alias("change")))
    w = Window.partitionBy("value").orderBy("load")
    runs = changes.select("value", F.sum("change").over(w).alias("n"), F.col("load").alias("since"),
                          F.lead("load", 1, n_loads).over(w).alias("until")).where("n > 0")
    return runs.select("value", "n", F.explode(F.sequence("since", F.col("until") - 1)).alias("load"))


def level_rules(versions: DataFrame, n_loads: int) -> DataFrame:
    """(rule, since, until, score, risk_level): what the answers meant during which loads.
    There are at most nine different rules, so the table has a few rows for each load."""
    kept = versions.where("kept")
    median: Column = F.percentile("value", 0.5, F.col("n"))
    ages = counts_by_load(kept.where("age IS NOT NULL"), "age", n_loads).groupBy("load").agg(
        (median > recipe.SENIOR_AGE).cast("int").alias("missing_is_senior"))
    rules = counts_by_load(kept, "rule", n_loads).join(ages, "load", "left").withColumn(
        "score", F.col("value.points") + F.when(F.col("value.age_known"), 0).otherwise(F.col("missing_is_senior")))
    rules = cut_lineage(rules)
    medians = rules.groupBy("load").agg(F.percentile("score", 0.5, F.col("n")).alias("median"))
    level = F.when(F.col("score") > F.col("median"), recipe.HIGH).otherwise(recipe.LOW)
    found = rules.join(medians, "load").select(F.col("value").alias("rule"), "load", "score", level.alias("risk_level"))
    # Loads in a row with one meaning become one row. A rule that no version had for some
    # loads has none there, and no version asks for them.
    w = Window.partitionBy("rule").orderBy("load")
    before = F.lag(F.struct("score", "risk_level", (F.col("load") + 1).alias("load"))).over(w)
    starts = found.withColumn("new", ~before.eqNullSafe(F.struct("score", "risk_level", "load"))).where("new")
    return starts.select("rule", F.col("load").alias("since"), F.lead("load", 1, n_loads).over(w).alias("until"),
                         "score", "risk_level")


def risk_level_history(survey: DataFrame) -> DataFrame:
    """One row for each load (``batch_id``) after which a record has another risk level than
    before: record_id, batch_id, previous_level, risk_level, score, in_batch.

    A level is null while the gender rule drops the record. ``in_batch`` is false where only
    other records' answers moved the level. Repeated rows change nothing.
    """
    batches = survey.select("batch_id").where("batch_id IS NOT NULL").distinct()
    loads = cut_lineage(batches.withColumn("load", F.row_number().over(Window.orderBy("batch_id")) - 1))
    n_loads = loads.count()
    versions = cut_lineage(record_versions(survey, loads))
    rules = cut_lineage(level_rules(versions, n_loads)).select(
        F.col("rule").alias("_rule"), F.col("since").alias("_since"), F.col("until").alias("_until"),
        "score", "risk_level")
    held = join_small(versions.where("kept"), rules, (F.col("rule") == F.col("_rule")) & (
        F.col("_since") < F.coalesce("until", F.lit(n_loads))) & (F.col("since") < F.col("_until"))).select(
        "record_id", F.greatest("since", "_since").alias("load"), "score", "risk_level",
        (F.col("_since") <= F.col("since")).alias("in_batch"))
    dropped = versions.where("NOT kept").select(
        "record_id", F.col("since").alias("load"), F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("string").alias("risk_level"), F.lit(True).alias("in_batch"))
    before = F.lag("risk_level").over(Window.partitionBy("record_id").orderBy("load"))
    changed = held.union(dropped).withColumn("previous_level", before).where(
        ~F.col("previous_level").eqNullSafe(F.col("risk_level")))
    return join_small(changed, loads, ["load"]).select(
        "record_id", "batch_id", "previous_level", "risk_level", F.col("score").cast("int").alias("score"), "in_batch")
