"""Village coverage and expected deliveries on built rows with spelling variants."""

import datetime as dt


from gravida.operators import reports
from gravida.schemas import MOTHERS, VHWS


def _mothers(spark, rows):
    full = []
    for r in rows:
        values = {f.name: None for f in MOTHERS.fields}
        values.update(r)
        full.append(tuple(values[f.name] for f in MOTHERS.fields))
    return spark.createDataFrame(full, MOTHERS)


def test_village_coverage_matches_spelling_variants(spark):
    mothers = _mothers(spark, [
        dict(id=1, name="a", village="Shitu", risk_score=0.9),
        dict(id=2, name="b", village=" SHITU", risk_score=0.2),
        dict(id=3, name="c", village="Anel  Hill", risk_score=None),
        dict(id=4, name="d", village=None),
        dict(id=5, name="e", village="Far Away", risk_score=0.6),
    ])
    vhws = spark.createDataFrame([(1, "w1", " shitu,  Anel hill ", None, None),
                                  (2, "w2", "Shitu,Shitu", None, None),
                                  (3, "w3", None, None, None)], VHWS)
    got = {r.village: (r.mothers, r.high_risk_mothers, r.workers, r.covered)
           for r in reports.village_coverage(mothers, vhws).collect()}
    assert got == {"shitu": (2, 1, 2, True), "anel hill": (1, 0, 1, True),
                   "far away": (1, 1, 0, False)}


def test_expected_deliveries_uses_edd_then_lmp(spark):
    mothers = _mothers(spark, [
        dict(id=1, name="a", edd=dt.date(2025, 3, 5), lmp=dt.date(2024, 1, 1), risk_score=0.7),
        dict(id=2, name="b", lmp=dt.date(2024, 7, 1), risk_score=0.1),  # due 2025-04-07
        dict(id=3, name="c"),
    ])
    got = {r.month: (r.mothers, r.high_risk_mothers) for r in reports.expected_deliveries(mothers).collect()}
    assert got == {"2025-03": (1, 1), "2025-04": (1, 0)}


def test_overdue_only_scheduled_before_today_with_known_mother(spark):
    from gravida.operators import worklists
    from gravida.schemas import APPOINTMENTS
    today = dt.date(2024, 1, 31)
    mothers = _mothers(spark, [dict(id=1, name="a", risk_score=0.7)])
    visits = spark.createDataFrame([
        (1, 1, today - dt.timedelta(days=1), "Antenatal", "Scheduled", False, None),
        (2, 1, today, "Antenatal", "Scheduled", False, None),
        (3, 1, today - dt.timedelta(days=1), "Antenatal", "Missed", False, None),
        (4, 9, today - dt.timedelta(days=1), "Antenatal", "Scheduled", False, None)], APPOINTMENTS)
    rows = worklists.overdue_appointments(visits, mothers, today).collect()
    assert [(r.appointment_id, r.triage_level) for r in rows] == [(1, "High")]


def test_risk_bands_and_village_averages(spark):
    mothers = _mothers(spark, [dict(id=i, name="m", village="V", risk_score=s)
                               for i, s in enumerate([0.39, 0.4, 0.6, 0.8, None])])
    bands = dict(reports.risk_distribution(mothers).collect())
    assert bands == {"Low": 2, "Medium": 1, "High": 1, "Critical": 1}
    one = _mothers(spark, [dict(id=i, name="m", village="V", risk_score=s)
                           for i, s in enumerate([0.6, 0.8, None])])
    row = reports.village_risk(one).first()
    assert (row.total_mothers, round(row.avg_risk, 9), row.high_risk_count) == (3, 0.7, 1)
