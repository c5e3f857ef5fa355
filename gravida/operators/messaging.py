"""Reminder and alert messages, and the per-class view of stored predictions.

Messages are built as outbox rows (phone and text), one per visit or mother; delivery is a
separate concern.  Stored predictions are read from their JSON (or older single-quoted) text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.breakdown import parse_breakdown
from ..functions.messages import alert_text, reminder_text
from ..functions.parsing import ntz_literal
from .ordering import new_keys

APPOINTMENT_REMINDERS_SQL = """
SELECT a.id AS appointment_id, m.phone,
       'Reminder: Your ' || a.appointment_type || ' visit is on '
         || strftime(a.appointment_date, '%Y-%m-%d') || '. Please attend. - HealthTeam' AS message
FROM appointments a JOIN mothers m ON a.mother_id = m.id
WHERE a.status = 'Scheduled' AND a.appointment_date >= DATE '2025-01-01'
  AND a.reminder_sent IS NOT TRUE
"""


def appointment_reminders(appointments: DataFrame, mothers: DataFrame, as_of: dt.date,
                          sender: str) -> DataFrame:
    """One reminder per upcoming ``Scheduled`` visit not yet reminded, to the mother's phone.

    Returns ``appointment_id, mother_id, phone, message``; visits of unknown mothers drop out.
    """
    visits = (appointments
              .where((F.col("status") == "Scheduled") & (F.col("appointment_date") >= F.lit(as_of))
                     & ~F.coalesce(F.col("reminder_sent"), F.lit(False)))
              .select(F.col("id").alias("appointment_id"), "mother_id", "appointment_date",
                      "appointment_type"))
    phones = mothers.select(F.col("id").alias("mother_id"), "phone")
    return (visits.join(phones, "mother_id")
            .select("appointment_id", "mother_id", "phone",
                    reminder_text("appointment_type", "appointment_date", sender).alias("message")))


def outbox_rows(messages: DataFrame, notifications: DataFrame, now: dt.datetime,
                priority: str = "medium", order: str = "appointment_id") -> DataFrame:
    """Notifications rows for ``messages`` (``mother_id``, ``message``), status ``pending``,
    with new ids above the outbox's current maximum."""
    rows = messages.select(order, F.col("mother_id").alias("user_id"), "message")
    keyed = new_keys(rows, notifications, "id", [order])
    return keyed.select("id", "user_id", "message", F.lit(priority).alias("priority"),
                        F.lit("pending").alias("status"),
                        ntz_literal(now).alias("created_at"),
                        F.lit(None).cast("timestamp_ntz").alias("sent_at"))


def deliveries(notifications: DataFrame, mothers: DataFrame, now: dt.datetime) -> DataFrame:
    """What becomes of each pending message: ``notification_id, phone, message, status, error, sent_at``.

    A message is ``sent`` unless its mother is unknown, has no phone, or it has no text; the first of
    these is its ``error``, and it has ``failed``.  Phone and text are left as they are.
    """
    people = mothers.select(F.col("id").alias("user_id"), F.col("phone"), F.lit(True).alias("_known"))
    pending = notifications.where(F.col("status") == "pending").select(F.col("id").alias("notification_id"), "user_id", "message")

    def blank(column: str) -> Column:
        return F.coalesce(F.trim(column), F.lit("")) == ""

    error = F.when(F.col("_known").isNull(), "unknown_mother").when(blank("phone"), "no_phone").when(blank("message"), "no_text")
    return pending.join(people, "user_id", "left").withColumn("error", error).select(
        "notification_id", "phone", "message", F.when(F.col("error").isNull(), "sent").otherwise("failed").alias("status"),
        "error", F.when(F.col("error").isNull(), ntz_literal(now)).alias("sent_at"))


def risk_alerts(mothers: DataFrame, sender: str, urgent_levels=("High",)) -> DataFrame:
    """Alert text per mother from the level in her stored prediction.

    Mothers without a phone or a readable prediction get no row.  Only ``High`` gets the
    urgent text by default; every other level, ``Critical`` included, gets the general one.
    """
    parsed = mothers.select("id", "phone", parse_breakdown("risk_breakdown")["risk_level"].alias("level"))
    return (parsed.where(F.col("phone").isNotNull() & F.col("level").isNotNull())
            .select("id", "phone", "level", alert_text("level", sender, urgent_levels).alias("message")))


def probability_breakdown(mothers: DataFrame) -> DataFrame:
    """One row per (mother, class) of her stored class probabilities, with a display label
    such as ``High: 12.34%``."""
    probs = parse_breakdown("risk_breakdown")["all_probabilities"]
    return (mothers.select("id", F.explode(probs).alias("class", "probability"))
            .withColumn("label", F.concat(F.col("class"), F.lit(": "),
                                          F.format_string("%.2f", F.col("probability") * 100),
                                          F.lit("%"))))


# Stored prediction text made readable as JSON: number wrappers removed, single quotes doubled.
_FIXED_BREAKDOWN_SQL = ("replace(regexp_replace(risk_breakdown, 'np\\.[a-z0-9_]+\\(([^()]*)\\)', '\\1', 'g'), "
                        "'''', '\"')")

RISK_ALERTS_SQL = f"""
SELECT id, phone, level,
  CASE WHEN level = 'High' THEN '⚠️ HIGH RISK ALERT: Please see a healthcare provider immediately. - HealthTeam'
       ELSE '⚠️ RISK ALERT: Risk level is ' || level || '. Please follow up with your healthcare provider. - HealthTeam'
  END AS message
FROM (SELECT id, phone, CASE WHEN json_valid(fixed) THEN json_extract_string(fixed, '$.risk_level') END AS level
      FROM (SELECT id, phone, {_FIXED_BREAKDOWN_SQL} AS fixed FROM mothers))
WHERE phone IS NOT NULL AND level IS NOT NULL
"""

PROBABILITY_BREAKDOWN_SQL = f"""
SELECT id, class, probability, class || ': ' || printf('%.2f', probability * 100) || '%' AS label
FROM (SELECT id, unnest(map_keys(m)) AS class, unnest(map_values(m)) AS probability
      FROM (SELECT id, json_transform(json_extract(fixed, '$.all_probabilities'), '"MAP(VARCHAR, DOUBLE)"') AS m
            FROM (SELECT id, {_FIXED_BREAKDOWN_SQL} AS fixed FROM mothers) WHERE json_valid(fixed)))
"""
