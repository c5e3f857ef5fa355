"""Text of the reminder and alert messages sent to mothers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URGENT_ALERT_TEMPLATE = "⚠️ HIGH RISK ALERT: Please see a healthcare provider immediately. - {sender}"
GENERAL_ALERT_TEMPLATE = ("⚠️ RISK ALERT: Risk level is {level}. Please follow up with your "
                          "healthcare provider. - {sender}")


def reminder_text(appointment_type, appointment_date, sender: str) -> Column:
    """Visit reminder; NULL when the visit type or date is NULL."""
    kind = F.col(appointment_type) if isinstance(appointment_type, str) else appointment_type
    day = F.col(appointment_date) if isinstance(appointment_date, str) else appointment_date
    return F.concat(
        F.lit("Reminder: Your "), kind, F.lit(" visit is on "), F.date_format(day, "yyyy-MM-dd"),
        F.lit(f". Please attend. - {sender}"),
    )


def alert_text(level, sender: str, urgent_levels=("High",)) -> Column:
    """Urgent text for the urgent levels (only ``High`` by default), else a general one."""
    lvl = F.col(level) if isinstance(level, str) else level
    urgent = URGENT_ALERT_TEMPLATE.format(sender=sender)
    head, tail = GENERAL_ALERT_TEMPLATE.format(level="\0", sender=sender).split("\0")
    return F.when(lvl.isin(list(urgent_levels)), F.lit(urgent)).otherwise(
        F.concat(F.lit(head), lvl, F.lit(tail)))
