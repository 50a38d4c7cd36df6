"""Standard parameters of the scheduled report set.

Reports are run for a fixed reporting date and periods, so that reruns and
backfills give the same rows.  Every job function also takes these as
arguments; these are only the defaults of the ``*_job`` entry points.
"""

from __future__ import annotations

import datetime as dt

#: the reporting instant for "recent" and "last six months" reports
AS_OF = dt.datetime(2025, 11, 15, 12, 0, 0)
#: trailing window of the recent usage ranking, in days
RECENT_DAYS = 30
#: whole months before the current one in the monthly revenue report
MONTHS_BACK = 6
#: closed range of the manager's date-range reports (bare dates mean midnight)
RANGE_START = dt.date(2025, 1, 1)
RANGE_END = dt.date(2025, 3, 31)
#: billing period: opening and closing register readings are taken at these instants
PERIOD_START = dt.date(2025, 9, 30)
PERIOD_END = dt.date(2025, 10, 31)
#: cashier recorded on payments posted through the payment form
CASHIER = "U-003"
#: rows shown in the top-consumers chart
TOP_N = 5


def sql_params() -> dict[str, str]:
    """The parameters as SQL literals, for the reference SQL templates."""
    def stamp(value) -> str:
        if isinstance(value, dt.datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return value.strftime("%Y-%m-%d 00:00:00")
    return {
        "as_of": stamp(AS_OF),
        "days": str(RECENT_DAYS),
        "months_back": str(MONTHS_BACK),
        "start": stamp(RANGE_START),
        "end": stamp(RANGE_END),
        "period_start": stamp(PERIOD_START),
        "period_end": stamp(PERIOD_END),
        "cashier": CASHIER,
        "top_n": str(TOP_N),
    }
