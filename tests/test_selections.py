"""Selections pick rows and never move a benchmark."""

from __future__ import annotations

from datetime import date

from dealflow.plans import coaches, insurers, selections


def test_choosing_coaches_leaves_benchmarks_alone(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    default = selections.coach_selection_report_job(spark, tables_dir).toPandas()
    nobody = selections.coach_selection_report_job(spark, tables_dir, coaches=[]).toPandas()
    key = ["section", "category"]
    bench = default[default.is_benchmark].sort_values(key).reset_index(drop=True)
    assert nobody.is_benchmark.all() and nobody.sort_values(key).reset_index(drop=True).equals(bench)
    first = coaches.filter_domains_job(spark, tables_dir).first().coaches[:2]
    assert set(default[~default.is_benchmark].coach) <= set(first)


def test_default_insurers_and_range_give_the_default_figures(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    chosen = [r.insurer for r in insurers.default_insurers_job(spark, tables_dir).collect()]
    got = selections.insurer_selection_report_job(spark, tables_dir, insurers.DEFAULT_START, insurers.DEFAULT_END, chosen).collect()
    want = insurers.insurer_kpis_job(spark, tables_dir).first().asDict()
    assert {r.name: r.value for r in got if r.section == "kpi"} == want


def test_nothing_selected(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    long_ago = date(2000, 1, 1)
    kpi = selections.insurer_selection_report_job(spark, tables_dir, long_ago, long_ago).orderBy("rank").collect()
    assert [(r.name, r.value, r.label) for r in kpi] == [
        ("revenue", 0.0, "€ 0"), ("mean_days", None, None), ("dropout_pct", 0.0, "0.0%"), ("n", 0.0, "0")]
    leads = selections.territory_selection_report_job(spark, tables_dir, statuses=()).collect()
    assert {r.leads for r in leads} == {0}
    focus = [r.name for r in sorted(leads, key=lambda r: r.rank) if r.section == "focus"]
    assert focus == sorted(focus) and len(focus) == 20
