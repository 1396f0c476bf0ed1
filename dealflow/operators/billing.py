"""The three billability policies and the billing-derived measures.

Policy A (by guidance) decides billability in the extract job, per insurer
group and amount of guidance. Policy B (by cut-off date) re-decides it in the
coach report from the fact table. Policy C (by approval date) decides it from
the billing spreadsheet in the insurer report. All three are kept by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, UNKNOWN, Rules
from dealflow.functions.rounding import round_binary
from dealflow.functions.text import is_blank, norm, strip
from dealflow.functions.timestamps import floor_days, midnight, parse_crm_timestamp, seconds_between

FULL_A, DROPOUT_A = "VOLLEDIG", "DROPOUT"
FULL_B, DROPOUT_B, NOT_BILLABLE_B = "Volledig", "Dropout", "Niet declarabel"
FULL_C, DROPOUT_C = "Volledig", "Deel/Dropout"
LOST_C, RUNNING_C = "Verloren (Niet declarabel)", "Lopende Pipeline"


def record_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Birth date known, patient id present, insurer present and not unknown."""
    return ((norm("geboortedatum_bekend") == F.lit("true"))
            & ~is_blank("patient_id")
            & ~is_blank("verzekeraar")
            & (norm("verzekeraar") != F.lit(UNKNOWN.lower())))


def _flag_a(name: str, rules: Rules) -> Column:
    return norm(name) == F.lit(rules.policy_a_flag_true)


def _guidance_type(vgz_ok: Column, dsw_ok: Column, rules: Rules) -> Column:
    """The decision table of policy A: rows are amounts of guidance, columns insurer
    groups. A group member without its group's flag is never billable."""
    ins = norm("verzekeraar")
    g = norm("hoeveelheid_begeleiding")
    vgz = ins.isin(*rules.vgz_group_exact)
    dsw = ins.isin(*rules.dsw_group_exact)
    later = (rules.guidance_more_than_half, rules.guidance_full)
    vgz_type = (F.when(~vgz_ok, None)
                .when(g == rules.guidance_less_than_half, DROPOUT_A)
                .when(g.isin(*later), FULL_A))
    dsw_type = (F.when(~dsw_ok, None)
                .when(g.isin(rules.guidance_first_session, rules.guidance_less_than_half, *later), FULL_A))
    other_type = (F.when(g == rules.guidance_intake_only, DROPOUT_A)
                  .when(g.isin(rules.guidance_first_session, rules.guidance_less_than_half, *later), FULL_A))
    decided = F.when(vgz, vgz_type).when(dsw, dsw_type).otherwise(other_type)
    return F.when(~is_blank("hoeveelheid_begeleiding"), decided).cast("string")


def policy_a_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Billing type under policy A, null when not billable."""
    decided = _guidance_type(_flag_a("vgz_voldoende_begeleiding", rules), _flag_a("dsw_1e_sessie_is_geweest", rules), rules)
    return F.when(record_valid(rules), decided)


def type_by_guidance(rules: Rules = DEFAULT_RULES) -> Column:
    """The billing type that policy A would give a complete record with its group's flag."""
    return _guidance_type(F.lit(True), F.lit(True), rules)


def billing_gaps(rules: Rules = DEFAULT_RULES) -> Column:
    """Names of the record fields that fail policy A's checks, in a fixed order."""
    ins = norm("verzekeraar")
    failing = (
        ("geboortedatum_bekend", norm("geboortedatum_bekend") != F.lit("true")),
        ("patient_id", is_blank("patient_id")),
        ("verzekeraar", is_blank("verzekeraar") | (ins == F.lit(UNKNOWN.lower()))),
        ("vgz_voldoende_begeleiding", ins.isin(*rules.vgz_group_exact) & ~_flag_a("vgz_voldoende_begeleiding", rules)),
        ("dsw_1e_sessie_is_geweest", ins.isin(*rules.dsw_group_exact) & ~_flag_a("dsw_1e_sessie_is_geweest", rules)),
    )
    return F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in failing)))


def policy_a_value(kind: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Euros that a policy A billing type earns; 0 when there is none."""
    return (F.when(kind == FULL_A, F.lit(rules.tariff_full)).when(kind == DROPOUT_A, F.lit(rules.tariff_dropout))
            .otherwise(F.lit(0.0)))


def with_policy_a(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = policy_a_type(rules)
    return (deals.withColumn("record_valid", record_valid(rules))
            .withColumn("declarabel_type", t)
            .withColumn("declarabel_status", F.col("declarabel_type").isNotNull()))


def with_days_to_billable(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable date and days from the deal's start to it (policy A deals).

    The start is the earliest call-back inflow entry for call-back deals, else
    the creation time. Needs ``declarabel_status``, ``first_set``,
    ``is_callback``, ``createdate`` and the inflow entry columns.
    """
    inflow = [parse_crm_timestamp(f"inflow_entered_raw_{i}") for i in range(len(rules.callback_inflow_stages))]
    earliest_inflow = F.least(*inflow) if len(inflow) > 1 else inflow[0]
    baseline = F.coalesce(F.when(F.col("is_callback"), earliest_inflow), F.col("createdate"))
    billable = F.col("declarabel_status") & F.col("first_set").isNotNull()
    days = round_binary(seconds_between(F.col("first_set"), baseline) / F.lit(86400.0))
    return (deals.withColumn("declarabel_op", F.when(billable, F.date_trunc("second", F.col("first_set"))))
            .withColumn("days_to_declarable", F.when(billable, days)))


def _contains_any(c: Column, tokens: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for t in tokens:
        out = out | c.contains(t)
    return out


def with_policy_b(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable date and type by insurer cut-off dates (coach report rules).

    Needs fact columns. Adds ``billable_date``, ``billing_type``,
    ``days_to_revenue``, ``is_won``, ``is_lost`` and ``coach``.
    """
    ins = F.lower(F.coalesce(F.col("verzekeraar"), F.lit("")))
    entered = midnight(F.col("date_entered_stage"))
    started = F.coalesce(F.when(F.col("dealstage") == rules.in_guidance_stage, entered), F.col("createdate"))
    closed = F.coalesce(F.when(F.col("dealstage") == rules.closed_won_stage, entered), F.col("createdate"))
    vgz = _contains_any(ins, rules.vgz_group_contains)
    dsw = _contains_any(ins, rules.dsw_group_contains)
    vgz_ok = strip("vgz_voldoende") == F.lit(rules.policy_b_flag_true)
    dsw_ok = strip("dsw_sessie") == F.lit(rules.policy_b_flag_true)
    date = (F.when(vgz, F.when(vgz_ok & (closed > F.lit(rules.vgz_cutoff)), closed))
            .when(dsw, F.when(dsw_ok & (started >= F.lit(rules.dsw_cutoff)), started))
            .otherwise(F.when((strip(ins) != "") & (started > F.lit(rules.other_cutoff)), started)))
    dropout = _contains_any(F.lower(F.coalesce(F.col("begeleiding"), F.lit(""))), rules.dropout_tokens)
    btype = F.when(F.col("billable_date").isNull(), NOT_BILLABLE_B).when(dropout, DROPOUT_B).otherwise(FULL_B)
    return (facts.withColumn("billable_date", date)
            .withColumn("billing_type", btype)
            .withColumn("days_to_revenue", F.col("days_to_declarable").cast("double"))
            .withColumn("is_won", F.col("billing_type") != NOT_BILLABLE_B)
            .withColumn("is_lost", F.coalesce(F.col("status_bucket") == "verloren", F.lit(False)))
            .withColumn("coach", F.coalesce(F.col("coach_attribuut"), F.lit(UNKNOWN))))


def clean_insurer(c: Column) -> Column:
    """Canonical insurer of the billing sheet: stripped, then whole-value,
    case-sensitive renames; missing spellings become ``Onbekend``."""
    s = strip(c)
    return (F.when(s.isNull() | s.isin("", "nan", "None"), F.lit(UNKNOWN))
            .when(s == F.lit("univé"), F.lit("Unive"))
            .when(s.isin("zk", "achmea"), F.lit("Zilveren Kruis"))
            .otherwise(s))


def with_policy_c(invoiced: DataFrame, created: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Case status, billable flag, value, days to approval and age per invoiced row.

    ``created`` holds ``(deal_id, created)``: the creation time of each deal's
    first landed row. It is unique per deal, so the join keeps every invoiced row.
    """
    return (with_case_status(invoiced, rules).join(created, "deal_id", "left")
            .withColumn("days_to_approval", floor_days(F.col("approval"), F.col("created"))))


def with_case_status(invoiced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The part of policy C that the billing sheet alone decides."""
    from dealflow.functions.timestamps import parse_sheet_date

    approval = parse_sheet_date(F.col("mag_gedeclareerd_worden_datum"))
    guidance = F.lower(F.coalesce(F.col("hoeveelheid_begeleiding"), F.lit("")))
    bucket = F.lower(F.coalesce(F.col("status_bucket"), F.lit("")))
    status = (F.when(F.col("approval").isNotNull(),
                     F.when(_contains_any(guidance, rules.full_tokens), FULL_C).otherwise(DROPOUT_C))
              .when(bucket.contains("verloren"), LOST_C)
              .otherwise(RUNNING_C))
    value = (F.when(F.col("status") == FULL_C, F.lit(rules.tariff_full))
             .when(F.col("status") == DROPOUT_C, F.lit(rules.tariff_dropout))
             .otherwise(F.lit(0.0)))
    year = strip("geboortejaar")
    age = F.when(year.rlike(r"^[+-]?[0-9]+$"), F.lit(rules.age_reference_year) - year.try_cast("int"))
    return (invoiced
            .withColumn("insurer", clean_insurer(F.col("verzekeraar")))
            .withColumn("approval", approval)
            .withColumn("status", status)
            .withColumn("is_billable", F.col("approval").isNotNull())
            .withColumn("value", value)
            .withColumn("age", age.cast("int")))
