"""Declared schemas of the registry tables and of the files that feed them.

Registry tables are fixed: they are read with these schemas, never inferred, so a job sees
the same types whatever the files hold.  Timestamps are ``TIMESTAMP_NTZ`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .config import FEATURES, FLAGS

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Stored type of each feature in the mothers table.
MOTHER_FEATURE_TYPES = {
    "bmi": D, "blood_pressure": D, "gestational_age": I,
    **{flag: I for flag in FLAGS},
    "previous_miscarriages": I, "hb_level": D, "urine_protein": I, "blood_glucose": D,
}

MOTHERS = _fields(
    ("id", L), ("name", S), ("age", I), ("phone", S), ("village", S), ("risk_score", D),
    ("risk_breakdown", S), ("created_at", TS), ("assigned_vhw_id", L),
    *[(name, MOTHER_FEATURE_TYPES[name]) for name in FEATURES[1:]],
    ("lmp", DT), ("edd", DT),
)

VHWS = _fields(("id", L), ("name", S), ("assigned_villages", S), ("phone", S), ("created_at", TS))

APPOINTMENTS = _fields(
    ("id", L), ("mother_id", L), ("appointment_date", DT), ("appointment_type", S),
    ("status", S), ("reminder_sent", B), ("created_at", TS),
)

FOLLOW_UPS = _fields(
    ("id", L), ("mother_id", L), ("vhw_id", L), ("assigned_date", TS), ("status", S), ("notes", S),
)

NOTIFICATIONS = _fields(
    ("id", L), ("user_id", L), ("message", S), ("priority", S), ("status", S),
    ("created_at", TS), ("sent_at", TS),
)

SYNC_LOG = _fields(("table_name", S), ("record_id", L), ("sync_time", TS), ("status", S))

COHORT_RAW = _fields(("row_id", L), ("source_file", S), *[(name, S) for name in FEATURES],
                     ("risk_level", S))

INTAKE_FORMS = _fields(
    ("intake_id", L), ("device_id", S), ("captured_at", TS), ("received_at", TS),
    ("name", S), ("phone", S), ("village", S), ("age", I), ("bmi", D), ("blood_pressure", I),
    ("gestational_age", I), (FLAGS[0], I), ("previous_miscarriages", I),
    *[(flag, I) for flag in FLAGS[1:]], ("hb_level", D), ("urine_protein", I),
    ("blood_glucose", I), ("lmp", DT),
)

REMOTE_MOTHERS = _fields(
    ("change_seq", L), ("id", L), ("name", S), ("age", I), ("phone", S), ("village", S),
    ("lmp", DT), ("edd", DT), ("risk_score", D), ("pulled_at", TS),
)

APPOINTMENT_REQUESTS = _fields(
    ("request_id", L), ("mother_id", L), ("appointment_date", DT), ("appointment_type", S),
    ("requested_at", TS),
)

FOLLOW_UP_ACTIONS = _fields(
    ("action_id", L), ("mother_name", S), ("mother_id", L), ("vhw_id", L), ("requested_at", TS),
)

# Every table a registry root or an input folder can hold, by name.
TABLES = {
    "mothers": MOTHERS,
    "vhws": VHWS,
    "appointments": APPOINTMENTS,
    "follow_ups": FOLLOW_UPS,
    "notifications": NOTIFICATIONS,
    "sync_log": SYNC_LOG,
    "cohort_raw": COHORT_RAW,
    "intake_forms": INTAKE_FORMS,
    "remote_mothers": REMOTE_MOTHERS,
    "appointment_requests": APPOINTMENT_REQUESTS,
    "follow_up_actions": FOLLOW_UP_ACTIONS,
}

# The six tables a registry holds.
REGISTRY_TABLES = ["mothers", "vhws", "appointments", "follow_ups", "notifications", "sync_log"]
