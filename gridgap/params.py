"""Run parameters of the standard reporting run.

Several results depend on a reporting date (the year the yearly series ends, the
moment freshness is graded, the load time stamped on population rows). They are
fixed here instead of read from the wall clock so that a rerun reproduces the
same tables; pass other values to the query functions for a different run.
"""

# Last year of the yearly station series.
AS_OF_YEAR = 2026
# Moment at which source freshness is graded (UTC).
FRESHNESS_AS_OF = "2026-04-25T00:00:00Z"
# Day against which station confirmations are judged stale.
CONFIRMATION_AS_OF = "2026-04-22"
# Load time stamped on every population row of a load (UTC, no zone).
POPULATION_LOADED_AT = "2026-05-01 00:00:00"

# First year of the yearly series and the longest series built.
SERIES_START_YEAR = 1995
SERIES_MAX_YEARS = 100

# Sizes of the ranked reports.
TOP_N_CITIES = 25
TOP_K_HEAVY_HITTER_CITIES = 50
TOP_K_STATES_PER_YEAR = 5
DCFAST_GAP_MIN_STATIONS = 20
