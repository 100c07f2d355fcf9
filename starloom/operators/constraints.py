"""Keys, references, required columns and limits, checked as jobs because Parquet enforces none."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.errors import ConstraintError
from starloom.functions.cells import longer_than
from starloom.functions.sql_text import to_sql_list, to_named_columns
from starloom.model.table import Frames, Table
from starloom.operators.frames import union_all

_KEY_CHECK_COLUMNS = "(key, number, text, unheld)"


def find_duplicate_keys(rows: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """The key values that several rows share, with the range of those rows' ids."""
    figures = to_named_columns(
        lowest_id=f"min({row_id})", highest_id=f"max({row_id})", copies="count(*)"
    )
    return rows.groupBy(*key).agg(*figures).filter("copies > 1")


def find_dangling_references(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """The values of ``column`` that no parent has, with how many rows hold each. Null passes."""
    used = (
        child.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*to_named_columns(child_rows="count(*)"))
    )
    return used.join(parent.selectExpr(f"{key} AS {column}"), column, "left_anti")


def find_violations(
    new: Frames, stored: Frames | None = None, text_limits: bool = True
) -> DataFrame:
    """One row per declared ``rule`` that ``new`` rows break, with their number and an example key.

    ``stored`` rows are not checked, but they hold keys: new rows may refer to those and must not
    repeat them. Every row states which keys it holds and which it needs, and one aggregate finds
    the keys held twice or not at all. So each table is read once and nothing is joined.
    """
    claims, rules = _build_key_checks(new, stored, text_limits)
    rule = f"array({to_sql_list(rules)})[if(holders = 0, if_unheld, key)]"
    return (
        claims.groupBy("key", "number", "text")
        .agg(
            *to_named_columns(
                holders="count_if(unheld IS NULL)",
                rows="count(*)",
                if_unheld="min(unheld)",
            )
        )
        .filter("holders != 1")
        .groupBy(*to_named_columns(rule=rule))
        .agg(
            *to_named_columns(
                rows="sum(if(holders = 0, rows, holders))",
                example="min(coalesce(text, string(number)))",
            )
        )
    )


def require_valid(
    new: Frames, stored: Frames | None = None, text_limits: bool = True
) -> None:
    """Raise if there are any ``violations``. They are itemized only once it is known that there are some."""
    claims, _ = _build_key_checks(new, stored, text_limits)
    if _has_violations(claims):
        broken = sorted(find_violations(new, stored, text_limits).collect())
        details = (
            f"{rule} in {rows} rows, such as {example!r}"
            for rule, rows, example in broken
        )
        raise ConstraintError("; ".join(details))


def _build_key_checks(
    new: Frames, stored: Frames | None, text_limits: bool
) -> tuple[DataFrame, list[str]]:
    """What every row claims, and the rules that the claims refer to by number."""
    claims = _KeyCheckBuilder()
    stated = [(rows, claims.held(table)) for table, rows in (stored or {}).items()]
    for table, rows in new.items():
        types = dict(rows.dtypes)
        flaw = claims.bad_value(table, _build_value_rules(table, types, text_limits))
        stated.append((rows, [*claims.held(table), *claims.needed(table, types), flaw]))
    every = union_all(
        rows.selectExpr(
            f"stack({len(made)}, {', '.join(made)}) AS {_KEY_CHECK_COLUMNS}"
        )
        for rows, made in stated
    )
    return every.filter(
        "key IS NOT NULL AND (number IS NOT NULL OR text IS NOT NULL)"
    ), list(claims.rules)


def _has_violations(claims: DataFrame) -> bool:
    """Whether any claimed value is held twice or not at all.

    Generated keys are dense, so 64 neighbours share one row of the aggregate, with a bit each. A value
    that is held twice leaves fewer bits than holders.
    """
    bit = "shiftleft(1L, int(coalesce(number, 0) & 63))"
    figures = to_named_columns(
        holders="count_if(unheld IS NULL)",
        held=f"bit_or(if(unheld IS NULL, {bit}, 0))",
        claimed=f"bit_or({bit})",
    )
    words = claims.groupBy(
        "key", *to_named_columns(word="shiftright(number, 6)"), "text"
    ).agg(*figures)
    return words.filter("holders != bit_count(held) OR claimed != held").count() > 0


class _KeyCheckBuilder:
    """SQL for what a row claims. Rules are shuffled as their number in ``rules``.

    A claim is a value of a ``key``, which is known by the rule that repeating it breaks. The value is
    a ``number`` for integer keys and else ``text``. ``unheld`` is the rule broken if no row holds the
    value, or null if this very row does.
    """

    def __init__(self):
        self.rules: dict[str, int] = {}

    def held(self, table: Table) -> list[str]:
        keys = [key for key in (table.key, table.unique) if key]
        return [
            f"{self._key(table, key)}, {_key_value_sql(table, key)}, int(NULL)"
            for key in keys
        ]

    def needed(self, table: Table, given: Mapping[str, str]) -> list[str]:
        return [
            f"{self._key(field.parent, field.parent.key)}, {_key_value_sql(table, [field.name])},"
            f" {self._number(f'{table.name}.{field.name} has no parent')}"
            for field in table.references
            if field.name in given
        ]

    def bad_value(self, table: Table, conditions: Mapping[str, str]) -> str:
        """A row's first bad value, as the need for a key that nothing holds."""
        cases = (
            f"WHEN {holds} THEN {self._number(rule)}"
            for rule, holds in conditions.items()
        )
        broken = f"CASE {' '.join(cases)} END"
        example = (
            f"if({broken} IS NULL, NULL, coalesce({_to_string_sql(table.key)}, ''))"
        )
        return f"{broken}, bigint(NULL), {example}, {broken}"

    def _number(self, rule: str) -> int:
        return self.rules.setdefault(rule, len(self.rules))

    def _key(self, table: Table, columns: Sequence[str]) -> int:
        return self._number(f"{table.name}.{'+'.join(columns)} repeats")


def _key_value_sql(table: Table, columns: Sequence[str]) -> str:
    """SQL for a claim's ``number`` and ``text``."""
    if len(columns) == 1 and table[columns[0]].type in ("int", "bigint"):
        return f"try_cast({columns[0]} AS bigint), string(NULL)"
    return f"bigint(NULL), {_to_string_sql(columns)}"


def _to_string_sql(columns: Sequence[str]) -> str:
    return (
        f"string({columns[0]})"
        if len(columns) == 1
        else f"to_json(struct({', '.join(columns)}))"
    )


def _build_value_rules(
    table: Table, given: Mapping[str, str], text_limits: bool
) -> dict[str, str]:
    """The rules on the given columns' values, each with the condition that breaks it."""
    rules = {}
    for field in (field for field in table.fields if field.name in given):
        name = field.name
        label = f"{table.name}.{field.name}"
        if not field.nullable:
            rules[f"{label} is null"] = f"{name} IS NULL"
        if field.limit and text_limits:
            rules[f"{label} is too long"] = longer_than(name, field.limit)
        if given[name] != field.type:
            unfit = f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
            rules[f"{label} does not fit {field.type}"] = unfit
    return rules
