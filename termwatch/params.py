"""Run parameters and the fixed texts of the expiry reports.

Every report is a pure function of the source tables and one ``ReportParams``
value.  The reporting instant ``as_of`` is explicit, so any day can be rerun
and two reports of one run always see the same clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Look-ahead of the daily job, in days.
DEFAULT_DAYS = 120

# The reporting instant the catalog's jobs use when the caller passes none.
# A fixed instant keeps catalog runs reproducible; the daily job passes the
# current time instead (see termwatch.cli).
DEFAULT_AS_OF = dt.datetime(2025, 9, 3, 8, 30, 0)

# Horizon, in days, of the forecast jobs.
DEFAULT_HORIZON = 365

# Attribute code of a document's contractual end date.
END_DATE_OF_CONTRACT = "END_DATE_OF_CONTRACT"

# Equipment attribute types holding the end date ("Дата окончания БЗ").
EQUIPMENT_END_ATTRIBUTE_TYPES = (4849932501, 4849932601)

# LIKE patterns that select notification groups by name.  "_" is the LIKE
# wildcard for one character, so "АОx..." matches and "АО" alone does not.
GROUP_NAME_PATTERNS = ("АО_%", "КМ_%", "УРП_%")

# Text printed for a missing contract code or legal contract number.
ABSENT_TEXT = "Отсутствует"

# Text of a digest section whose report has no rows.
NO_DATA_TEXT = "Нет данных"

# Label that precedes a section's mailing list in the digest.
MAILING_LIST_LABEL = "Список рассылки:"

# Introduction line of the digest; {days} is the look-ahead.
DIGEST_INTRO = "Информация за {days} дней до наступления даты окончания по следующим позициям:"

# Display labels of the report columns, by column name.
COLUMN_LABELS = {
    "legal_name": "Юр.лицо",
    "subscriber_code": "Абонент",
    "contract_code": "Договр",
    "legal_contract": "Юр.договор",
    "equipment": "Оборудование",
    "service": "Подписка",
    "end_ts": "Дата окончания",
    "group_names": "Группа",
    "emails": "E-mail",
}

# Digest sections: number, title, and the report that fills it.
SECTIONS = (
    (1, "По Оборудованию", "equipment_address"),
    (2, "По Договорам", "contract"),
    (3, "По Договорам. Доп параметр", "contract_attr"),
    (4, "По Подпискам", "subscription"),
    (5, "По Дате окончания БЗ", "equipment_attr"),
)

SECTION_TITLES = {number: title for number, title, _ in SECTIONS}


def parse_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Accept a datetime, a date (midnight) or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


@dataclass(frozen=True)
class ReportParams:
    """Everything a report run depends on besides the tables.

    ``mode`` is ``"exact"`` (the end, shifted by one second, falls on the
    target day) or ``"within"`` (as_of < end <= start of the target day).
    ``runs`` daily runs in a row, the first at ``as_of``, can be reported
    together in exact mode: each end is due in exactly one of them.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    days: int = DEFAULT_DAYS
    mode: str = "exact"
    runs: int = 1
    active_state_id: int = 1
    fact_address_type_id: int = 1
    end_date_code: str = END_DATE_OF_CONTRACT
    end_attribute_types: tuple[int, ...] = EQUIPMENT_END_ATTRIBUTE_TYPES
    group_patterns: tuple[str, ...] = GROUP_NAME_PATTERNS
    absent_text: str = ABSENT_TEXT

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", parse_timestamp(self.as_of))
        if isinstance(self.days, bool) or not isinstance(self.days, int):
            raise TypeError(f"days must be an integer, got {self.days!r}")
        if self.mode not in ("exact", "within"):
            raise ValueError(f"mode must be 'exact' or 'within', got {self.mode!r}")
        if self.runs < 1 or self.runs > 1 and self.mode != "exact":
            raise ValueError("several runs can be reported together in exact mode only")

    @property
    def run_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def target_day(self) -> dt.date:
        """T: the calendar day of as_of plus ``days``."""
        return self.run_date + dt.timedelta(days=self.days)

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


def make_params(as_of=None, days: int = DEFAULT_DAYS, mode: str = "exact", **kw) -> ReportParams:
    return ReportParams(as_of=DEFAULT_AS_OF if as_of is None else as_of, days=days, mode=mode, **kw)
