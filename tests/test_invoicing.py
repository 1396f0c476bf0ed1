from datetime import datetime

import pytest

from dealflow.plans.invoicing import approval_time_curve, billing_timeline, invoice_run, write_invoice_run
from tests.builders import deals_df, history_df, invoiced_df

VALID = {"createdate": "2025-06-01T10:00:00.000Z", "geboortedatum_bekend": "true", "patient_id": "P1", "verzekeraar": "Menzis"}


def invoiced(spark, rows):
    """rows: (deal, intake, approval, invoice, guidance, insurer, bucket)."""
    return invoiced_df(spark, [(d, i, a, f, None, g, None, v, b, None) for d, i, a, f, g, v, b in rows])


def test_share_still_waiting(spark):
    rows = [("1", "2026-01-01", "2026-01-11", None, None, "VGZ", None), ("2", "2026-01-12", None, None, None, "VGZ ", "actief"),
            ("3", "2025-12-01", "31-12-2025", None, None, "VGZ", "verloren"),
            ("4", "2025-12-01", None, None, None, "VGZ", " Verloren "),  # lost without approval: left out
            ("5", "2026-01-05", "2026-01-01", None, None, "VGZ", None),  # approved before its intake: left out
            ("6", "2026-02-03", "2026-02-04", None, None, "VGZ", None), ("7", "junk", "2026-01-01", None, None, "VGZ", None),
            ("8", "2026-01-01", "2026-02-05", None, None, None, None), ("9", "2026-01-30", "2026-01-30", None, None, None, None)]
    got = {(r.insurer, r.days): (r.at_risk, r.approved, pytest.approx(r.waiting_share)) for r in approval_time_curve(invoiced(spark, rows)).collect()}
    assert got == {("VGZ", 10): (3, 1, 2 / 3), ("VGZ", 30): (1, 1, 0.0), ("Onbekend", 0): (2, 1, 0.5)}
    assert approval_time_curve(invoiced(spark, [])).count() == 0


def timeline_by_replay(changes):
    """(from, until, type) of one valid record's stretches, by looking at one change after the other."""
    kinds = {"alleen de intake": "DROPOUT", "volledige begeleiding gevolgd": "VOLLEDIG"}
    latest = {}
    for at, value in changes:
        latest[at] = max(latest.get(at, ""), value or "")
    out, open_since, kind = [], None, None
    for at in sorted(latest):
        new = kinds.get(latest[at].strip().lower())
        if new != kind:
            if kind:
                out.append((open_since, at, kind))
            open_since, kind = at, new
    return [*out, (open_since, None, kind)] if kind else out


def test_timeline_equals_replay(spark):
    import random
    rng = random.Random(3)
    deals = {f"d{i}": VALID for i in range(12)} | {"old": VALID | {"createdate": "2024-01-01T00:00:00Z"}, "incomplete": VALID | {"patient_id": " "}}
    changes = []
    for deal in deals:
        for _ in range(300 if deal == "d3" else rng.randrange(12)):  # one deal with most of the changes
            at = datetime(2025, rng.randrange(1, 13), rng.randrange(1, 4))
            changes.append((deal, at, rng.choice([None, "", "Alleen de intake ", "alleen de intake", "Volledige begeleiding gevolgd", "anders"])))
    landed = [(d, "hoeveelheid_begeleiding", v, at.isoformat() + "Z", None) for d, at, v in changes * 2]
    landed += [("d1", "hoeveelheid_begeleiding", "alleen de intake", "2026-02-02T00:00:00Z", None), ("d1", "dealstage", "alleen de intake", "2025-01-01T00:00:00Z", None),
               ("d1", "hoeveelheid_begeleiding", "alleen de intake", "junk", None)]
    got: dict[str, list] = {}
    rows = billing_timeline(deals_df(spark, [(d, p, 0, i) for i, (d, p) in enumerate(deals.items())]), history_df(spark, landed)).collect()
    for r in sorted(rows, key=lambda r: (r.deal_id, r.period)):
        got.setdefault(r.deal_id, []).append((r.from_ts, r.until_ts, r.billing_type))
        assert r.period == len(got[r.deal_id])
    expected = {d: timeline_by_replay([(at, v) for x, at, v in changes if x == d]) for d in deals if d.startswith("d")}
    assert got == {d: periods for d, periods in expected.items() if periods}


def test_invoice_run_holds_doubtful_cases(spark, tmp_path):
    full = "Volledige begeleiding gevolgd"
    rows = [("once", "2025-10-01", "2026-01-02", None, full, "VGZ", None)] * 2 + [
        ("paid", "2025-10-01", "2026-01-02", None, full, "VGZ", None), ("paid", "2025-10-01", "2026-01-02", "2026-01-05", full, "VGZ", None),
        ("differs", "2025-10-01", "2026-01-02", None, full, "VGZ", None), ("differs", "2025-10-01", "2026-01-01", None, "Alleen de intake", "VGZ", None),
        ("later", "2025-10-01", "2026-02-02", None, full, "VGZ", None),
        ("half later", "2025-10-01", "2026-02-02", None, full, "DSW", None), ("half later", "2025-10-01", "2026-01-31", None, full, "VGZ", None),
        ("nobody", "2025-10-01", "2026-01-02", None, "Alleen de intake", "onbekend", None)]
    deals = deals_df(spark, [(d, VALID, 0, i) for i, d in enumerate(("once", "paid", "differs", "later"))]
                     + [("once", {}, 1, 0), ("half later", VALID | {"createdate": "1999-01-01"}, 2, 0)])
    cases = invoice_run(invoiced(spark, rows), deals)
    got = {r.deal_id: (r.insurer, r.approval, r.amount, r.waiting_days, r.held_for) for r in cases.collect()}
    assert got == {
        "once": ("VGZ", datetime(2026, 1, 2), 205.0, 30, []), "differs": ("VGZ", datetime(2026, 1, 1), None, 31, ["rows_differ"]),
        "half later": ("VGZ", datetime(2026, 1, 31), 205.0, 1, []),
        "nobody": ("onbekend", datetime(2026, 1, 2), 102.5, 30, ["insurer_unknown", "record_invalid"])}
    write_invoice_run(cases, str(tmp_path / "run"))
    read = spark.read.parquet
    assert [tuple(r) for r in read(str(tmp_path / "run" / "totals")).collect()] == [("VGZ", 2, 410.0)]
    assert {r.deal_id for r in read(str(tmp_path / "run" / "held")).collect()} == {"differs", "nobody"}
    assert {(r.deal_id, r.folder) for r in read(str(tmp_path / "run" / "to_invoice")).collect()} == {("once", "VGZ"), ("half later", "VGZ")}
