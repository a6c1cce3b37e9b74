"""Field positions of the delivered files (numbered from 0).

These positions are fixed by the delivered formats; every parser reads
fields by these numbers.
"""

CANDIDATES = 12

# Election results: one line per polling station.
VOTE_DEPT_CODE = 0
VOTE_DEPT_NAME = 1
VOTE_CONSTITUENCY = 2
VOTE_COMMUNE_CODE = 4       # local part, without the department prefix
VOTE_COMMUNE_NAME = 5
VOTE_STATION_CODE = 6
VOTE_REGISTERED = 7
VOTE_ABSTENTIONS = 8
VOTE_VOTERS = 10
VOTE_BLANK = 12
VOTE_INVALID = 15
VOTE_EXPRESSED = 18


def candidate_base(k: int) -> int:
    """First field (panel number) of candidate k, for k = 1..12."""
    return 21 + 7 * (k - 1)


def candidate_surname(k: int) -> int:
    return candidate_base(k) + 2


def candidate_votes(k: int) -> int:
    return candidate_base(k) + 4


def candidate_share_exp(k: int) -> int:
    """Percent of expressed votes of candidate k: field 27 + 7(k-1)."""
    return candidate_base(k) + 6


# Unemployment: code, label, then quarter q of year y at 2 + 4(y-1982) + (q-1).
JOBLESS_CODE = 0
JOBLESS_LABEL = 1
JOBLESS_FIRST_YEAR = 1982
JOBLESS_LAST_YEAR = 2021


def jobless_field(year: int, quarter: int) -> int:
    return 2 + 4 * (year - JOBLESS_FIRST_YEAR) + (quarter - 1)


# Recorded offences.
OFFENCE_COMMUNE = 0
OFFENCE_YEAR = 1
OFFENCE_CLASS = 2
OFFENCE_UNIT = 3
OFFENCE_PUBLISHED = 4
OFFENCE_COUNT = 5
OFFENCE_POPULATION = 6
OFFENCE_DWELLINGS = 8
OFFENCE_MONTH = 10
OFFENCE_SERVICE = 11

# Hourly wages: code, then 18 wages in this order.
WAGE_CODE = 0
WAGE_COLUMNS = [
    "wage_all", "wage_manager", "wage_intermediate", "wage_employee", "wage_manual",
    "women_all", "women_manager", "women_intermediate", "women_employee", "women_manual",
    "men_all", "men_manager", "men_intermediate", "men_employee", "men_manual",
    "age_18_25", "age_26_50", "age_51_plus",
]

# Department lookup.
DEPT_REGION = 0
DEPT_CHIEF_TOWN = 1
DEPT_CODE = 2
DEPT_NAME = 3

# The 15 departments of the combined election report, by code.
FACTOR_DEPARTMENTS = (59, 75, 13, 69, 92, 93, 33, 62, 78, 77, 94, 44, 31, 91, 76)
