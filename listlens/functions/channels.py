"""Canonical acquisition channels from raw source labels.

Raw labels arrive in any case and spacing.  They are compared lower-cased and
trimmed against the rule table below: exact values first, then SQL LIKE
patterns, in which '_' matches any one character and '%' any run (so
'ageistx' matches 'ageist_%').  Placeholders and blanks give NULL; a label that
matches no rule keeps its trimmed text with its original case.

The rule table becomes one SQL CASE expression, evaluated inside whole-stage
codegen with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no source given".
PLACEHOLDERS = ["none", "null", "(none)", "(null)", "-", "n/a"]

# Channel label, exact lower-cased values, LIKE patterns; in rule order.
CHANNEL_RULES = [
    ("Organic", ["organic", "direct"], []),
    ("Website", ["website", "homepage", "home", "web", "site", "games_website"], []),
    ("AllHealthy", ["ahcpl1", "allhealthy", "allhealthy.com"], []),
    ("TDCPL", ["tdcpl1", "tdcpl2"], ["td_cpl2%"]),
    ("LSCPL", ["lscpl1", "lscpl2", "ls_cpl2", "livingsimply", "livingsimply.com"], []),
    ("Meta", ["facebook", "meta", "fb", "ig"], []),
    ("IFCPL", ["if", "ifcpl1"], []),
    ("Taboola", ["taboola"], []),
    ("HealthBrief", ["healthbrief"], []),
    ("SuperAge Quiz", ["superagequiz", "longevity_quiz"], []),
    ("TheAgeist", ["theageist", "theageist001", "ageist"], ["ageist_%", "ageistrequest%"]),
    ("RRCPL", ["recommendedreads.com", "rr_cpl2"], ["rrcpl1%"]),
    ("Campaign Monitor", ["campaign_monitor"], []),
    ("Welcome Flow", ["welcome flow", "welcome+flow"], []),
    ("NNCPL", ["nncpl1"], ["nn_cpl2%", "nn1_cpl2%"]),
    ("ISCPL", ["is", "iscpl1"], []),
    ("AI", ["chatgpt.com", "perplexity", "nbot.ai"], []),
    ("Refind", ["refind"], []),
    ("SuperAge", ["superage"], []),
]

# Label that is only trusted at the acquisition-record level.
RECORD_ONLY_CHANNEL = "Taboola"
# Fallback when no level names a channel.
DEFAULT_CHANNEL = "Organic"


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "\\'") + "'" for v in values)


def channel_sql(column: str) -> str:
    """The rule table as one SQL CASE expression over a column name."""
    raw = f"`{column}`"
    v = f"lower(trim({raw}))"
    branches = [f"WHEN {raw} IS NULL OR {v} = '' OR {v} IN ({_quoted(PLACEHOLDERS)}) THEN NULL"]
    branches += [f"WHEN {v} IN ({_quoted(exact)}) THEN '{label}'" for label, exact, _ in CHANNEL_RULES]
    branches += [f"WHEN {v} LIKE '{pattern}' THEN '{label}'"
                 for label, _, patterns in CHANNEL_RULES for pattern in patterns]
    return f"CASE {' '.join(branches)} ELSE trim({raw}) END"


def canonical_channel(column: str) -> Column:
    """Canonical channel label of a raw source column (NULL for placeholders and blanks)."""
    return F.expr(channel_sql(column))
