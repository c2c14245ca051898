"""Define privacy rules and apply them to mask entire datasets."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabletwin.functions import masks
from tabletwin.functions.sql import quoted, string_literal
from tabletwin.functions.values import as_text, get_type_family, get_column_role
from tabletwin.operators.melting import (
    COLUMN_LABEL_SCHEMA,
    ColumnName,
    label_columns,
    melt,
)
from tabletwin.runtime import (
    get_session,
    create_local_df,
    spread,
    union_all,
    attach_labels,
)
from tabletwin.schema import RelationalSchema, Tables

SALT_ENV_VAR = "SYNTHETIC_DATA_SALT"
MAX_RULES = 100_000


def resolve_salt(override: str | None = None, env_var: str = SALT_ENV_VAR) -> str:
    """Return ``override`` if provided, otherwise the salt in ``env_var``. Raise if the salt is missing or empty."""
    salt = os.environ.get(env_var) if override is None else override
    if not salt:
        raise masks.MissingSaltError(
            f"Masking needs a salt: pass one or set {env_var}."
        )
    return salt


@dataclass(frozen=True)
class PrivacyRules:
    """The columns to mask and the environment variable holding the salt. The salt itself is never stored here.

    Columns in ``key_columns`` use the one-to-one mask in every table. Columns in ``compatible`` (all columns if it
    is True) use the legacy mask from earlier releases instead, which can cause key collisions.
    """

    columns: dict[str, tuple[str, ...]]
    key_columns: frozenset[str] = frozenset()
    salt_variable: str = SALT_ENV_VAR
    compatible: bool | Sequence[str] = False

    @classmethod
    def for_schema(
        cls,
        schema: RelationalSchema,
        extra_columns: Mapping[str, Sequence[str]] | None = None,
        salt_variable: str = SALT_ENV_VAR,
        compatible: bool | Sequence[str] = False,
    ) -> PrivacyRules:
        """Build rules that mask primary keys, both join keys of every link (to preserve joins) and ``extra_columns``."""
        ids = {table: schema.id_columns(table) for table in schema.tables}
        columns = {
            table: tuple(
                dict.fromkeys([*ids[table], *(extra_columns or {}).get(table, ())])
            )
            for table in ids
        }
        key_columns = frozenset(column for names in ids.values() for column in names)
        return cls(
            {table: names for table, names in columns.items() if names},
            key_columns,
            salt_variable,
            compatible,
        )

    @classmethod
    def from_table(
        cls, rules_df: DataFrame, key_columns: Iterable[str] = ()
    ) -> PrivacyRules:
        """Load rules from a hand-edited ``table_name``/``column_names`` table, ignoring duplicates and blanks."""
        entries = (
            rules_df.selectExpr("table_name", "explode(column_names) AS name")
            .filter("name != ''")
            .distinct()
        )
        rows = entries.limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"The privacy rules name more than {MAX_RULES} columns.")
        columns: dict[str, tuple[str, ...]] = {}
        for table, column in sorted(rows):
            columns[table] = (*columns.get(table, ()), column)
        return cls(columns, frozenset(key_columns))

    @property
    def sensitive_names(self) -> list[str]:
        """Names of the columns whose values must not appear in logs."""
        return sorted({column for names in self.columns.values() for column in names})

    def with_identifiers(self, identifiers: Sequence[ColumnName]) -> PrivacyRules:
        """Return a copy that also masks ``identifiers``, one-to-one in case they are undeclared join keys."""
        columns = dict(self.columns)
        for table, column in identifiers:
            columns[table] = tuple(dict.fromkeys([*columns.get(table, ()), column]))
        return replace(
            self,
            columns=columns,
            key_columns=self.key_columns | {column for _, column in identifiers},
        )

    def mask_for(self, column: str) -> Callable[[Column | str, str], Column]:
        if self.compatible is True or column in (self.compatible or ()):
            return masks.mask_compatible
        return masks.mask_one_to_one if column in self.key_columns else masks.mask

    def salt(self, override: str | None = None) -> str:
        return resolve_salt(override, self.salt_variable)

    def to_json(self) -> dict[str, Any]:
        return {
            "salt_variable": self.salt_variable,
            "compatible": self.compatible,
            "key_columns": sorted(self.key_columns),
            "columns": self.columns,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> PrivacyRules:
        columns = {table: tuple(names) for table, names in data["columns"].items()}
        return cls(
            columns,
            frozenset(data["key_columns"]),
            data["salt_variable"],
            data["compatible"],
        )


def mask_table(
    df: DataFrame, table: str, rules: PrivacyRules, salt: str | None = None
) -> DataFrame:
    """Mask the columns that ``rules`` lists for ``table``, skipping any that are not in ``df``.

    Date and timestamp keys remain valid dates and timestamps; all other masked columns become strings. Masking needs
    no shuffle or mapping table and also works on streaming DataFrames.
    """
    salt = rules.salt(salt)

    def mask_field(field: StructField) -> Column:
        mask_fn = rules.mask_for(field.name)
        if (
            mask_fn is masks.mask_one_to_one
            and get_column_role(field.dataType) == "datetime"
        ):
            return masks.mask_time_key(field, salt)
        return mask_fn(F.expr(as_text(field)), salt)

    fields_to_mask = [
        field for field in df.schema if field.name in rules.columns.get(table, ())
    ]
    return df.withColumns({field.name: mask_field(field) for field in fields_to_mask})


def mask_tables(tables: Tables, rules: PrivacyRules, salt: str | None = None) -> Tables:
    """Mask all tables with the same salt to preserve referential integrity."""
    return {table: mask_table(df, table, rules, salt) for table, df in tables.items()}


def build_mask_mapping(
    tables: Tables, masked_tables: Tables, rules: PrivacyRules, salt: str | None = None
) -> DataFrame:
    """Map each ``original`` value of the masked columns to its ``row_count`` and its value in ``masked_tables``.

    Intended for the data owner. ``masked`` is null if the value expected from the rules and salt is missing from
    ``masked_tables``.
    """
    columns = [
        (t, name)
        for t, df in tables.items()
        for name in df.columns
        if name in rules.columns.get(t, ())
    ]
    mappings = [
        create_local_df(
            get_session(tables),
            [],
            f"{COLUMN_LABEL_SCHEMA}, original string, masked string, row_count bigint",
        )
    ]
    for mask_fn in dict.fromkeys(rules.mask_for(name) for _, name in columns):
        mask_columns = [
            (table, name) for table, name in columns if rules.mask_for(name) is mask_fn
        ]
        value_counts = (
            melt(tables, mask_columns, original=as_text)
            .dropna()
            .groupBy("subject", "original")
            .count()
        )
        expected_df = spread(value_counts).withColumn(
            "value", mask_fn("original", rules.salt(salt))
        )
        actual_df = (
            melt(masked_tables, mask_columns, value=as_text)
            .distinct()
            .withColumn("masked", F.col("value"))
        )
        mappings.append(
            expected_df.join(actual_df, ["subject", "value"], "left").selectExpr(
                *label_columns(mask_columns, "table_name", "column_name"),
                "original",
                "masked",
                "count AS row_count",
            )
        )
    return union_all(mappings)


def build_time_key_mapping(
    tables: Tables,
    masked_tables: Tables,
    columns: Sequence[ColumnName],
    salt: str,
    other_salt: str,
) -> DataFrame:
    """Map each distinct date or timestamp in ``columns`` to its masked values under two salts, as strings.

    Intended for the data owner. ``masked`` and ``row_count`` are read from ``masked_tables`` and are null if the
    expected value is missing there.
    """

    def build_column_mapping(table: str, column: str) -> DataFrame:
        originals = (
            tables[table]
            .selectExpr(f"{quoted(column)} AS original")
            .dropna()
            .distinct()
        )
        field = originals.schema["original"]
        exprs = {
            "expected": masks.mask_time_key(field, salt),
            "masked_other": masks.mask_time_key(field, other_salt),
        }
        actual_df = (
            masked_tables[table]
            .groupBy(F.col(quoted(column)).alias("masked"))
            .agg(F.expr("count(*) AS row_count"))
        )

        def format_time_sql(name: str) -> str:
            with_fraction = f"rpad(rpad(string({name}), greatest(20, length(string({name}))), '.'), 26, '0')"
            return f"{f'string({name})' if get_type_family(field.dataType) == 'date' else with_fraction} AS {name}"

        joined = originals.withColumns(exprs).join(
            actual_df, F.expr("expected = masked"), "left"
        )
        labels = (
            f"{string_literal(table)} AS table_name",
            f"{string_literal(column)} AS column_name",
        )
        return joined.selectExpr(
            *labels,
            *map(format_time_sql, ("original", "masked", "masked_other")),
            "row_count",
        )

    return union_all(build_column_mapping(*column) for column in columns)


def audit_mask_collisions(
    tables: Tables, columns: Sequence[ColumnName], salt: str | None
) -> DataFrame:
    """Return each column's expected and observed distinct count after applying the default mask.

    Mapping n values at random to the S possible masks of their format yields ``S * (1 - (1 - 1/S)^n)`` distinct
    masks on average.
    """
    letter_count = "regexp_count(shape, '[Aa]')"
    digit_count = "regexp_count(shape, '9')"
    expected_sql = """
        CASE WHEN log_masks = 0 THEN 1D
             WHEN log_masks > 200 THEN n
             ELSE -exp(log_masks) * expm1(n * log1p(-exp(-log_masks)))
        END"""
    audit_df = (
        spread(melt(tables, columns, value=as_text).dropna().distinct())
        .select("subject", masks.mask("value", resolve_salt(salt)).alias("masked"))
        .groupBy("subject", "masked")
        .count()
        .groupBy("subject", masks.format_pattern("masked").alias("shape"))
        .agg(F.expr("sum(count) AS n"), F.expr("count(*) AS observed"))
        .withColumn(
            "log_masks",
            F.expr(
                f"{letter_count} * {math.log(26)}D + {digit_count} * {math.log(10)}D"
            ),
        )
        .groupBy("subject")
        .agg(
            F.expr("sum(n) AS distinct_values"),
            F.expr(f"sum({expected_sql}) AS expected_masks"),
            F.expr("sum(observed) AS observed_masks"),
        )
    )
    return attach_labels(audit_df, columns, COLUMN_LABEL_SCHEMA).fillna(0)
