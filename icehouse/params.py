"""Default parameters of the dashboard-style queries.

The dashboard opens on a month, a day and a reference date; callers pass their
own.  A bare call shows a period with activity in the sample data set.
"""

from __future__ import annotations

import datetime as dt
from string import Template

from icehouse.functions.calendar import month_bounds

DEFAULT_MONTH = "2025-08"
DEFAULT_DAY = dt.date(2025, 8, 6)
DEFAULT_AS_OF = dt.date(2025, 9, 1)
DEFAULT_CUTOFF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
DEFAULT_SCOPE = "month"

SCOPES = ("month", "overall")


def check_scope(scope: str) -> str:
    """Only 'month' and 'overall' are scopes; anything else is an error."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    return scope


def render_sql(sql: str, **params) -> str:
    """Fill ``$name`` placeholders of a reference SQL text.

    ``month`` also provides ``$month_start`` and ``$month_end`` (ISO dates of
    the half-open month range); dates are written in ISO form.
    """
    values = {}
    for key, value in params.items():
        if key == "month":
            start, end = month_bounds(value)
            values["month_start"] = start.isoformat()
            values["month_end"] = end.isoformat()
        values[key] = value.isoformat() if isinstance(value, dt.date) else value
    text = Template(sql).safe_substitute(values)
    for name in ("month_start", "month_end", "month", "scope", "day", "as_of"):
        if f"${name}" in text:
            raise KeyError(f"reference SQL needs parameter {name!r}")
    return text
