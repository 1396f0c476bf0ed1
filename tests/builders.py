"""Small hand-built CRM tables for tests. All names, ids and values are made up."""

from __future__ import annotations

from dealflow.sources.tables import SCHEMAS

COACHING, CALLBACK = "p-coaching", "p-callback"

PIPELINES = [
    ("p-old", "Nabeller (oud)", 2, []),
    (COACHING, "Coaching ", 0, [
        ("114855767", "Warme aanvraag", 0, "0.5"),
        ("15413222", "Intake gepland", 1, "0.5"),
        ("15413223", "In begeleiding", 2, "0.5"),
        ("15413631", "Start later", 3, "0.5"),
        ("15413226", " Afgesloten ", 4, "1.0"),
        ("15413632", "Geen interesse", 5, "0.0"),
        ("15413640", "Wachtlijst", 6, None),
    ]),
    (CALLBACK, "NABELLER", 1, [
        ("81675521", "Nabel 1", 0, "0.5"),
        ("116831596", "Nabel 4", 1, "0.5"),
        ("81686449", "Nabel 5", 2, "n/a"),
        ("15413631", "Start later (nabel)", 3, "0,5"),
    ]),
]

OWNERS = [("o1", "Anna", "de Vries", False), ("o2", " ", None, True), ("o3", "Bram", "Jansen", False)]


def deals_df(spark, rows):
    """rows: (deal_id, properties dict, page_id, page_pos)."""
    from datetime import datetime
    data = [(d, p, pg, pos, datetime(2025, 6, 1)) for d, p, pg, pos in rows]
    return spark.createDataFrame(data, SCHEMAS["deals"])


def pipelines_df(spark, rows=PIPELINES):
    return spark.createDataFrame(rows, SCHEMAS["pipelines"]).coalesce(1)


def owners_df(spark, rows=OWNERS):
    return spark.createDataFrame(rows, SCHEMAS["owners"])


def contacts_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["contacts"])


def history_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["deal_history"])


def invoiced_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["invoiced_deals"])
