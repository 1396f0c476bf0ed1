"""dealflow: Spark jobs for a coaching provider's CRM deal pipeline.

The package turns landed CRM extracts (deals, stage history, owners, contacts,
pipelines, property definitions) and the billing and territory spreadsheets into
a typed deal fact table, classifies billability under three insurer policies,
and builds the coach, lead-time, insurer and territory reports as DataFrames.

Layout:
    functions/  column expressions shared by all jobs (text cleaning, timestamp
                parsing, rounding, Dutch labels)
    sources/    readers and writers of landed tables and exported files
    operators/  reusable DataFrame transformations (first-landed dedupe,
                enrichment, billing policies, phases, statistics, ranking)
    plans/      the report jobs, one module per report
    streaming/  the incremental fact-table job over landing deal pages
"""

from dealflow.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
