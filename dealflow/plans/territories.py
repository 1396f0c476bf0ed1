"""Territory report: leads per postcode area and per territory holder, overall
or for one coach, with map points and rankings.

Leads are deal facts in a date range and status list, keyed by the first four
digits of the contact's postcode. They are counted per four-digit code *before*
meeting the areas: the count table has at most 10,000 rows (one per code), a
proven bound, so it is broadcast to the area rows. A repeated area repeats its
count, and leads outside all areas vanish, as the planning sheet expects.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.text import strip
from dealflow.operators.ranking import top_k
from dealflow.plans.etl import deal_facts_from
from dealflow.session import use_utc
from dealflow.sources.tables import Tables

# Four-digit postcodes: at most this many distinct lead keys.
PC4_DOMAIN = 10_000
DEFAULT_BUCKETS = ("actief", "gewonnen")
TEXT_COLUMNS = ("postcodevlak", "woonplaats", "coach", "bonus_coach", "resterende_coach",
                "overnemende_coach", "resterend_pakket")


def pc4(c: Column) -> Column:
    """First run of four consecutive digits, else null."""
    found = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(found != "", found)


def _coordinate(c: Column) -> Column:
    return strip(F.regexp_replace(F.translate(c, ",", "."), ";", "")).try_cast("double")


def territory_dimension(areas: DataFrame) -> DataFrame:
    """Areas with numeric coordinates and a four-digit code; rows lacking either coordinate dropped."""
    out = areas.select(
        "postcodevlak", pc4(F.col("postcodevlak")).alias("pc4"), "woonplaats",
        _coordinate(F.col("lat")).alias("lat"), _coordinate(F.col("long")).alias("long"),
        "coach", "bonus_coach", "resterende_coach", "overnemende_coach", "resterend_pakket")
    return out.filter(F.col("lat").isNotNull() & F.col("long").isNotNull())


def package_labels(packages: DataFrame) -> DataFrame:
    """Distinct stripped package names; each name labels itself."""
    name = strip(F.col("pakketnaam"))
    return (packages.select(name.alias("package")).filter(F.col("package").isNotNull() & (F.col("package") != ""))
            .distinct().withColumn("label", F.col("package")))


def leads_per_pc4(facts: DataFrame, start: date | None = None, end: date | None = None,
                  buckets: tuple[str, ...] = DEFAULT_BUCKETS) -> DataFrame:
    """Lead counts per four-digit postcode for an inclusive date range and status list.

    ``start``/``end`` default to the dates of the earliest and latest deal, i.e.
    no bound. An empty status list keeps nothing.
    """
    day = F.to_date("createdate")
    keep = F.col("status_bucket").isin(*buckets) if buckets else F.lit(False)
    if start is not None:
        keep = keep & (day >= F.lit(start))
    if end is not None:
        keep = keep & (day <= F.lit(end))
    return (facts.filter(keep).select(pc4(F.col("postcode")).alias("pc4"))
            .filter(F.col("pc4").isNotNull())
            .groupBy("pc4").agg(F.count(F.lit(1)).alias("leads")))


def territory_leads(territories: DataFrame, counts: DataFrame) -> DataFrame:
    """Every area row with its lead count (0 when none)."""
    joined = territories.join(F.broadcast(counts), "pc4", "left")
    return joined.select("postcodevlak", "pc4", "woonplaats", "coach", "bonus_coach", "resterende_coach",
                         "overnemende_coach", "resterend_pakket", "lat", "long",
                         F.coalesce(F.col("leads"), F.lit(0)).cast("bigint").alias("leads"))


def territory_kpis(leads: DataFrame) -> DataFrame:
    return leads.agg(F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("total_leads"),
                     F.count_if(F.col("leads") > 0).alias("active_areas"))


def role_of(coach: Column | str | None) -> Column:
    """Role of an area for the chosen coach, first match wins; ``Totaal`` with none."""
    if coach is None:
        return F.lit("Totaal")
    chosen = F.lit(coach) if isinstance(coach, str) else coach
    return (F.when(F.col("coach") == chosen, "Focus")
            .when(F.col("bonus_coach") == chosen, "Bonus")
            .when(F.col("resterende_coach") == chosen, "Resterend")
            .when(F.col("overnemende_coach") == chosen, "Overname")
            .otherwise("Overig"))


def territory_points(leads: DataFrame, coach: Column | str | None = None) -> DataFrame:
    """Map points: a coach's areas (even without leads), or all areas with leads."""
    rows = leads.withColumn("role", role_of(coach))
    rows = rows.filter(F.col("leads") > 0) if coach is None else rows.filter(F.col("role") != "Overig")
    return rows.select("postcodevlak", "pc4", "woonplaats", "lat", "long", "role", "leads",
                       (F.col("leads") + 2).alias("size"))


def coach_roster(areas: DataFrame) -> DataFrame:
    """Coaches selectable in the report: focus and taking-over coaches, code-point order."""
    names = (areas.select(F.col("coach").alias("coach"))
             .union(areas.select(F.col("overnemende_coach").alias("coach")))
             .filter(F.col("coach").isNotNull()).distinct())
    return _numbered_names(names)


def _numbered_names(names: DataFrame) -> DataFrame:
    from dealflow.operators.ranking import number_within
    numbered = number_within(names.withColumn("_all", F.lit(0)), ["_all"], [F.col("coach").asc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "coach")


def coach_territory_detail(leads: DataFrame, coach: Column | str) -> DataFrame:
    """Leads per role and postcode in one coach's areas."""
    pts = territory_points(leads, coach)
    return pts.groupBy("role", "pc4").agg(F.sum("leads").cast("bigint").alias("leads"))


def _top_holders(leads: DataFrame, column: str, k: int, label: Column) -> DataFrame:
    if not 5 <= k <= 50:
        raise ValueError("k must be between 5 and 50")
    sums = (leads.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.sum("leads").cast("bigint").alias("leads")))
    top = top_k(sums, [F.col("leads").desc(), F.col(column).asc()], k)
    return top.select("rank", label.alias("label"), "leads")


def top_focus_territories(leads: DataFrame, k: int = 10) -> DataFrame:
    return _top_holders(leads, "coach", k, F.concat(F.lit("Focus - "), F.col("coach")))


def top_bonus_territories(leads: DataFrame, k: int = 10) -> DataFrame:
    return _top_holders(leads, "bonus_coach", k, F.concat(F.lit("Bonus - "), F.col("bonus_coach")))


def top_remaining_packages(leads: DataFrame, labels: DataFrame, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    from dealflow.session import broadcast_if_small
    lab = broadcast_if_small(labels.select(F.col("package").alias("resterend_pakket"),
                                           F.col("label").alias("_label")), rules.broadcast_max_rows)
    top = _top_holders(leads, "resterend_pakket", k, F.col("resterend_pakket"))
    top = top.withColumnRenamed("label", "resterend_pakket")
    return (top.join(lab, "resterend_pakket", "left")
            .select("rank", F.coalesce(F.col("_label"), F.col("resterend_pakket")).alias("label"), "leads"))


# ---- jobs over a folder of landed tables ------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _leads(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return territory_leads(territory_dimension(t.postcode_areas), leads_per_pc4(deal_facts_from(t)))


def territory_dimension_job(spark, tables_dir):
    return territory_dimension(_tables(spark, tables_dir).postcode_areas)


def package_labels_job(spark, tables_dir):
    return package_labels(_tables(spark, tables_dir).package_names)


def territory_leads_job(spark, tables_dir):
    return _leads(spark, tables_dir)


def territory_kpis_job(spark, tables_dir):
    return territory_kpis(_leads(spark, tables_dir))


def territory_points_job(spark, tables_dir):
    return territory_points(_leads(spark, tables_dir))


def coach_roster_job(spark, tables_dir):
    return coach_roster(_tables(spark, tables_dir).postcode_areas)


def coach_territory_detail_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    a = t.postcode_areas
    first = (a.select(F.col("coach")).union(a.select("overnemende_coach"))
             .agg(F.min("coach")).scalar())
    return coach_territory_detail(_leads(spark, tables_dir), first)


def top_focus_territories_job(spark, tables_dir):
    return top_focus_territories(_leads(spark, tables_dir))


def top_bonus_territories_job(spark, tables_dir):
    return top_bonus_territories(_leads(spark, tables_dir))


def top_remaining_packages_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return top_remaining_packages(_leads(spark, tables_dir), package_labels(t.package_names))
