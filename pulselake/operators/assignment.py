"""Balanced care assignments: even caseloads within an organisation, with the fewest patients moved.

Caseloads are even when they differ by at most one.  A caregiver with more than
the smaller caseload keeps the larger one where possible, so the patients above a
caregiver's caseload are the fewest that can move.  All of them can: a caregiver
above the caseload has more patients than one below it, hence always one whom the
other does not look after yet.

Whole organisations never meet in one task.  Leaving patients and open places are
both numbered per organisation and joined by number.  A patient who would get the
same caregiver twice stays, and the next round pairs the rest anew.  From the third
round on, each remaining pair of caregivers is given a patient who fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.session import checkpoint_dir

ANY_PATIENT_ROUNDS = 2


def numbered(rows: DataFrame, keys: list[str], order: list[str], out: str = "number", seed: int = 0) -> DataFrame:
    """Number the rows of each key from 0, in an arbitrary but repeatable order, without gathering a key in one task.

    ``order`` names columns that tell a key's rows apart.  Rows are dealt over parts by hash and
    numbered within them; each part starts where the parts before it end.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(parts)))
    sizes = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return (dealt.withColumn("_place", place).join(starts, [*keys, "_part"])
            .withColumn(out, F.col("_start") + F.col("_place") - 1).drop("_part", "_place", "_start"))


def _caseloads(pairs: DataFrame, staff: DataFrame) -> DataFrame:
    """The number of patients each caregiver should have: ``caregiver``, ``organisation`` and ``share``."""
    loads = staff.join(pairs.groupBy(F.col("caregiver_id").alias("caregiver")).agg(F.count(F.lit(1)).alias("load")), "caregiver", "left")
    loads = loads.fillna(0, ["load"])
    totals = loads.groupBy("organisation").agg(F.sum("load").alias("patients"), F.count(F.lit(1)).alias("staff"))
    even = totals.select("organisation", F.expr("patients div staff").alias("even"), F.expr("patients % staff").alias("extra"))
    loads = loads.join(even, "organisation").withColumn("above", F.col("load") > F.col("even"))
    above = loads.groupBy("organisation").agg(F.count_if("above").alias("n_above"))
    # Caregivers above the even caseload come first for one patient more, then the others.
    places = F.when(F.col("above"), F.col("extra")).otherwise(F.col("extra") - F.col("n_above"))
    return (numbered(loads, ["organisation", "above"], ["caregiver"]).join(above, "organisation")
            .select("caregiver", "organisation", (F.col("even") + (F.col("number") < places).cast("bigint")).alias("share")))


def _wishes(plan: DataFrame, gaps: DataFrame, seed: int) -> DataFrame:
    """Leaving patients paired with open places of their organisation: ``user_id``, ``caregiver_id`` and ``to``."""
    staying = plan.where(F.col("new_caregiver_id") == F.col("caregiver_id")).select("user_id", "caregiver_id")
    leaving = staying.join(gaps.where("gap > 0").select(F.col("caregiver").alias("caregiver_id"), "organisation", "gap"), "caregiver_id")
    leaving = numbered(leaving, ["caregiver_id"], ["user_id"], seed=seed).where("number < gap").drop("number", "gap")
    places = gaps.where("gap < 0").select("organisation", F.col("caregiver").alias("to"), F.explode(F.sequence(F.lit(1), -F.col("gap"))).alias("place"))
    return (numbered(leaving, ["organisation"], ["user_id", "caregiver_id"], seed=seed)
            .join(numbered(places, ["organisation"], ["to", "place"], seed=seed), ["organisation", "number"])
            .select("user_id", "caregiver_id", "to"))


def _fitting(plan: DataFrame, wishes: DataFrame, seed: int) -> DataFrame:
    """For each pair of caregivers in ``wishes``, a patient of the first whom the second does not look after."""
    links = wishes.select("caregiver_id", "to").distinct()
    candidates = plan.where(F.col("new_caregiver_id") == F.col("caregiver_id")).select("user_id", "caregiver_id").join(links, "caregiver_id")
    taken = plan.select("user_id", F.col("new_caregiver_id").alias("to"))
    return (candidates.join(taken, ["user_id", "to"], "left_anti").groupBy("caregiver_id", "to")
            .agg(F.min_by("user_id", F.struct(F.xxhash64(F.lit(seed), "user_id", "to"), "user_id")).alias("user_id")))


def care_assignment_plan(spark: SparkSession, mapping: DataFrame, caregivers: DataFrame) -> DataFrame:
    """One row per patient and caregiver with the organisation and ``new_caregiver_id``, who takes over or stays.

    Caregivers without a known organisation keep their patients.
    """
    checkpoint_dir(spark)
    staff = caregivers.where("caregiver_id IS NOT NULL").groupBy(F.col("caregiver_id").alias("caregiver")).agg(F.min("organisation").alias("organisation"))
    pairs = mapping.where("user_id IS NOT NULL AND caregiver_id IS NOT NULL").select("user_id", "caregiver_id").distinct()
    plan = pairs.join(staff.withColumnRenamed("caregiver", "caregiver_id"), "caregiver_id", "left").select(
        "user_id", "caregiver_id", "organisation", F.col("caregiver_id").alias("new_caregiver_id")).checkpoint()
    shares = _caseloads(plan, staff.where("organisation IS NOT NULL")).checkpoint()
    seed = 0
    while True:
        loads = plan.groupBy(F.col("new_caregiver_id").alias("caregiver")).agg(F.count(F.lit(1)).alias("load"))
        gaps = shares.join(loads, "caregiver", "left").select(
            "caregiver", "organisation", (F.coalesce("load", F.lit(0)) - F.col("share")).alias("gap")).where("gap <> 0").checkpoint()
        if gaps.isEmpty():
            return plan
        wishes = _wishes(plan, gaps, seed)
        if seed >= ANY_PATIENT_ROUNDS:
            wishes = _fitting(plan, wishes, seed)
        taken = plan.select("user_id", F.col("new_caregiver_id").alias("to"))
        moves = (wishes.join(taken, ["user_id", "to"], "left_anti")
                 .groupBy("user_id", "caregiver_id").agg(F.min("to").alias("to"))
                 .groupBy("user_id", "to").agg(F.min("caregiver_id").alias("caregiver_id")))
        plan = plan.join(moves, ["user_id", "caregiver_id"], "left").select(
            "user_id", "caregiver_id", "organisation", F.coalesce("to", "new_caregiver_id").alias("new_caregiver_id")).checkpoint()
        seed += 1
