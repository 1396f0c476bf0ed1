"""Business rules of the deal pipeline, as one frozen configuration object.

Every stage id, insurer list, cut-off date, tariff and threshold used by the
jobs lives here, so a change of CRM set-up or billing agreement is a change of
configuration rather than of code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


def _utc(*args: int) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


# Funnel phases in report order, with the CRM stage ids that map to them.
# Index in this tuple is the phase order 0-10.
PHASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Warme aanvraag", ("114855767",)),
    ("Informatie aangevraagd", ("15415582",)),
    ("Gebeld, geen gehoor", ("15415583",)),
    ("Bereikt, later terugbellen", ("15415584",)),
    ("Bereikt, belafspraak ingepland", ("114803327",)),
    ("Intake gepland", ("15413222",)),
    ("In begeleiding", ("15413223",)),
    ("Tijdelijk stoppen (50%)", ("15413630",)),
    ("Start later", ("15413631",)),
    ("Afgesloten / Gewonnen", ("15413226",)),
    ("Geen interesse / Verloren", ("15413632", "25956255")),
)

OTHER_PHASE = "Overig"
LOST_PHASE = "Geen interesse / Verloren"
BENCHMARK_COACH = "Gemiddelde (Benchmark)"
UNKNOWN = "Onbekend"


@dataclass(frozen=True)
class Rules:
    """Tunable rules; the defaults are the provider's current agreements."""

    # Reference time replacing the wall clock, and the extraction window.
    as_of: datetime = _utc(2026, 2, 1)
    since: datetime = _utc(2025, 3, 1)

    # Stage ids.
    terminal_stages: tuple[str, ...] = ("15413226", "15413632", "25956255")
    callback_loss_stages: tuple[str, ...] = ("81675521", "81675523", "96512011")
    callback_inflow_stages: tuple[str, ...] = ("116831596", "81686449")
    in_guidance_stage: str = "15413223"
    closed_won_stage: str = "15413226"
    callback_label_token: str = "nabeller"
    closed_label: str = "afgesloten"

    # Policy A: insurer groups matched by equality after normalisation.
    vgz_group_exact: tuple[str, ...] = ("vgz", "unive", "umc", "izz", "iza", "zekur", "bewuzt")
    dsw_group_exact: tuple[str, ...] = ("dsw", "stad holland", "intwente", "rma", "rmo", "svzk")
    # Policy A: amount-of-guidance phrases (normalised).
    guidance_intake_only: str = "alleen de intake"
    guidance_first_session: str = "intake en eerste themasessie"
    guidance_less_than_half: str = "intake en minder dan de helft van de sessies"
    guidance_more_than_half: str = "intake en meer dan de helft van de sessies"
    guidance_full: str = "volledige begeleiding gevolgd"
    policy_a_flag_true: str = "true"

    # Policy B: insurer groups matched by substring of the lower-cased insurer.
    vgz_group_contains: tuple[str, ...] = (
        "vgz", "unive", "univé", "umc", "izz", "iza", "zekur", "bewuzt", "ku",
    )
    dsw_group_contains: tuple[str, ...] = ("dsw", "stad holland", "intwente", "rma", "rmo", "svzk")
    policy_b_flag_true: str = "Ja"
    vgz_cutoff: datetime = _utc(2024, 11, 1)
    dsw_cutoff: datetime = _utc(2024, 8, 1)
    other_cutoff: datetime = _utc(2024, 11, 1)
    dropout_tokens: tuple[str, ...] = ("alleen", "minder dan de helft")

    # Tariffs in euros per billing type.
    tariff_full: float = 205.0
    tariff_dropout: float = 102.5

    # Policy C: tokens in the guidance text that make a case full.
    full_tokens: tuple[str, ...] = ("volledig", "100")
    age_reference_year: int = 2026

    # Reported stage durations above this are taken as milliseconds.
    latest_time_ms_threshold: float = 1e9

    # Report parameters.
    recent_days: int = 90
    min_supported_cases: int = 5
    min_lead_time_cases: int = 30

    # Largest row count a dimension may have to be broadcast to every task.
    broadcast_max_rows: int = 1_000_000

    phases: tuple[tuple[str, tuple[str, ...]], ...] = field(default=PHASES)


DEFAULT_RULES = Rules()
