"""Reminders become pending outbox rows; alerts and breakdowns read stored predictions."""

import datetime as dt

from gravida.operators import messaging
from gravida.schemas import APPOINTMENTS, MOTHERS, NOTIFICATIONS


def _mothers(spark, rows):
    full = []
    for r in rows:
        values = {f.name: None for f in MOTHERS.fields}
        values.update(r)
        full.append(tuple(values[f.name] for f in MOTHERS.fields))
    return spark.createDataFrame(full, MOTHERS)


def test_reminders_to_outbox(spark):
    as_of = dt.date(2025, 1, 1)
    mothers = _mothers(spark, [dict(id=1, name="a", phone="+1"), dict(id=2, name="b")])
    visits = spark.createDataFrame([
        (10, 1, dt.date(2025, 1, 1), "Antenatal", "Scheduled", None, None),   # today: reminded
        (11, 1, dt.date(2024, 12, 31), "Antenatal", "Scheduled", False, None),  # past
        (12, 2, dt.date(2025, 2, 1), None, "Scheduled", False, None),          # no type: NULL text
        (13, 1, dt.date(2025, 2, 1), "Postnatal", "Scheduled", True, None),    # already sent
        (14, 9, dt.date(2025, 2, 1), "Postnatal", "Scheduled", False, None),   # unknown mother
    ], APPOINTMENTS)
    reminders = messaging.appointment_reminders(visits, mothers, as_of, "Team")
    got = {r.appointment_id: (r.phone, r.message) for r in reminders.collect()}
    assert got == {10: ("+1", "Reminder: Your Antenatal visit is on 2025-01-01. Please attend. - Team"),
                   12: (None, None)}
    outbox = spark.createDataFrame([(5, 1, "x", "low", "sent", None, None)], NOTIFICATIONS)
    rows = sorted(messaging.outbox_rows(reminders, outbox, dt.datetime(2025, 1, 1)).collect())
    assert [(r.id, r.user_id, r.status, r.sent_at) for r in rows] == [(6, 1, "pending", None),
                                                                      (7, 2, "pending", None)]


def test_alerts_follow_the_stored_level(spark):
    mothers = _mothers(spark, [
        dict(id=1, name="a", phone="+1", risk_breakdown='{"risk_level": "High"}'),
        dict(id=2, name="b", phone="+2", risk_breakdown="{'risk_level': 'Critical', 'risk_score': np.float64(0.9)}"),
        dict(id=3, name="c", phone=None, risk_breakdown='{"risk_level": "High"}'),
        dict(id=4, name="d", phone="+4", risk_breakdown="garbled"),
    ])
    got = {r.id: r.message for r in messaging.risk_alerts(mothers, "Team").collect()}
    assert set(got) == {1, 2}
    assert got[1].startswith("⚠️ HIGH RISK ALERT") and "Risk level is Critical" in got[2]
