"""Checks on the registry's own quality: double registrations, and drift from the training cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import FEATURES
from ..functions.parsing import nan_to_null, to_number


def duplicate_mothers(mothers: DataFrame) -> DataFrame:
    """Mothers in groups of two or more with equal name, village and age.

    Case and outer spaces of name and village don't matter.  A missing age, name or village
    keeps a mother out of every group.  Groups are counted before the join, so a frequent name
    is never gathered in one task.
    """
    keys = {"_name": F.trim(F.lower("name")), "_village": F.trim(F.lower("village")), "_age": F.col("age")}
    keyed = mothers.select("id", "name", "village", "age", "phone", *[k.alias(n) for n, k in keys.items()]) \
        .where((F.col("_name") != "") & (F.col("_village") != "") & F.col("_age").isNotNull())
    groups = keyed.groupBy(*keys).agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")) \
        .where("group_size > 1")
    return keyed.join(groups, list(keys)).select("id", "group_id", "group_size", "name", "village", "age", "phone")


def _feature_figures(rows: DataFrame, side: str, value) -> DataFrame:
    """Per feature: the share of rows without a value, and the mean and deviation of the others."""
    def figures(c: str) -> Column:
        v = value(c)
        return F.struct(F.lit(c).alias("feature"), F.avg(v.isNull().cast("double")).alias(f"{side}_missing"),
                        F.avg(v).alias(f"{side}_mean"), F.stddev_pop(v).alias(f"{side}_deviation"))

    return rows.agg(F.array(*map(figures, FEATURES)).alias("f")).select(F.inline("f"))


def feature_drift(cohort_raw: DataFrame, mothers: DataFrame) -> DataFrame:
    """Per risk feature: missing shares and means in the cohort file and in the registry, and the
    ``shift`` between the means in standard deviations of the cohort.

    Nothing is filled: missing and unreadable cells, blood pressures too, count as missing.
    """
    def cohort_value(c: str) -> Column:
        return to_number(F.substring_index(c, "/", 1) if c == "blood_pressure" else c)

    cohort = _feature_figures(cohort_raw, "cohort", cohort_value)
    registry = _feature_figures(mothers, "registry", lambda c: nan_to_null(F.col(c).cast("double")))
    shift = (F.col("registry_mean") - F.col("cohort_mean")) / F.nullif("cohort_deviation", F.lit(0.0))
    return cohort.join(registry, "feature").select(
        "feature", "cohort_missing", "registry_missing", "cohort_mean", "registry_mean", shift.alias("shift"))


def visit_dropout(mothers: DataFrame, appointments: DataFrame) -> DataFrame:
    """How many mothers of each registration month reach their first, second and further attended
    antenatal visit: ``month, visit_number, mothers, share``.

    Bookings of one day count once.  Visit 0 stands for the registration itself.  Mothers are first
    counted by their number of visits, so what is spread over the visit numbers is a small table.
    """
    attended = (F.col("appointment_type") == "Antenatal") & (F.col("status") == "Attended")
    visits = appointments.where(attended).select("mother_id", "appointment_date").distinct() \
        .groupBy(F.col("mother_id").alias("id")).agg(F.count("*").cast("int").alias("_visits"))
    reached = mothers.select("id", F.date_format("created_at", "yyyy-MM").alias("month")).join(visits, "id", "left") \
        .groupBy("month", F.coalesce("_visits", F.lit(0)).alias("_visits")).agg(F.count("*").alias("_mothers"))
    return reached.select("month", "_mothers", F.explode(F.sequence(F.lit(0), "_visits")).alias("visit_number")) \
        .groupBy("month", "visit_number").agg(F.sum("_mothers").alias("mothers")) \
        .withColumn("share", F.col("mothers") / F.max("mothers").over(Window.partitionBy("month")))


def research_extract(mothers: DataFrame, least: int = 5) -> DataFrame:
    """Features and score of the mothers without their identities.

    Age group, month of registration and village describe each row.  Where fewer than ``least`` mothers
    share all three, their village is withheld, and where still fewer share them, they are left out.
    """
    age = F.when(F.col("age") < 20, "under 20").when(F.col("age") <= 35, "20-35").when(F.col("age") > 35, "over 35")
    groups = ["age_group", "month", "village"]
    rows = mothers.select(age.alias("age_group"), F.date_format("created_at", "yyyy-MM").alias("month"),
                          F.trim(F.lower("village")).alias("village"), *FEATURES[1:], "risk_score")

    def mark_rare(df: DataFrame) -> DataFrame:
        rare = df.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).count().where(F.col("count") < least)
        same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
        return df.join(rare, same, "left").withColumn("_rare", F.col("count").isNotNull())

    hidden = mark_rare(rows).withColumn("village", F.when(~F.col("_rare"), F.col("village"))).select(rows.columns)
    return mark_rare(hidden).where(~F.col("_rare")).select(rows.columns)
