"""Date arithmetic that is independent of locale and time zone."""

from starloom.functions.sql_text import to_sql_list

# English month and day names used in the date dimension.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date: str) -> str:
    """Return the date as a yyyymmdd integer. Computing the key avoids a join with the date dimension."""
    return f"(year({date}) * 10000 + month({date}) * 100 + dayofmonth({date}))"


def delivery_days(order_date: str, ship_date: str) -> str:
    """Return the days from order to shipment, or 0 if the ship date precedes the order date."""
    return f"greatest(datediff({ship_date}, {order_date}), 0)"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return the date dimension's column expressions, using the ISO week and the calendar year."""
    month_name = f"element_at(array({to_sql_list(MONTH_NAMES)}), month({date}))"
    return {
        "date_key": date_key(date),
        "full_date": date,
        "year": f"year({date})",
        "quarter": f"quarter({date})",
        "quarter_name": f"concat('Q', quarter({date}))",
        "month": f"month({date})",
        "month_name": month_name,
        "month_short": f"left({month_name}, 3)",
        "week": f"weekofyear({date})",
        "day_of_month": f"dayofmonth({date})",
        "day_of_week": f"weekday({date}) + 1",
        "day_name": f"element_at(array({to_sql_list(DAY_NAMES)}), weekday({date}) + 1)",
        "is_weekend": f"int(weekday({date}) >= 5)",
    }


def month_number(date: str) -> str:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for a ``month_number`` value."""
    return f"make_date(int({month_index} DIV 12), {month_index} % 12 + 1, 1)"
