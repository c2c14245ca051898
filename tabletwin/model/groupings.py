"""Model groups that span multiple parents, such as match groups of items that belong to different exceptions.

A *fragment* is the set of members with the same owner and group; an owner's ungrouped members also form a fragment.
Each owner and group has a *profile*: its fragment counts by size and, for a group, its member counts by type.
The model stores profile frequencies and no IDs. Generation creates the owners and groups for each profile and randomly
pairs their equal-sized fragments, as in a configuration model, which preserves the real distributions on both sides.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import quoted, string_literal
from tabletwin.operators.expansion import explode_intervals
from tabletwin.operators.ordering import running_totals, permute_numbers
from tabletwin.runtime import run_concurrently, materialize
from tabletwin.sources.store import TableStore

MIN_ID_LENGTH = 16


@dataclass(frozen=True)
class GroupingModel:
    """Fitted distribution of members across owners and groups.

    Attributes:
        columns: Names of the member ID, owner, group and type columns.
        id_length: Length of generated IDs, chosen to differ from the length of every real ID.
        members: Number of real members.
        owners: One row per profile and fragment ``size`` (negative for ungrouped members). ``holders`` is the number
            of owners with the profile, indexed from ``holders_before``, and ``each`` is the fragment count per owner.
            Fragments and members are indexed by descending size from ``fragments_before`` and ``members_before``.
        groups: The same layout for groups, plus the profile's ``types``. ``earlier`` is the number of members in the
            profile's preceding rows.
    """

    columns: list[str]
    id_length: int
    members: int
    owners: DataFrame
    groups: DataFrame

    def save(self, path: str) -> None:
        metadata = {
            "columns": self.columns,
            "id_length": self.id_length,
            "members": self.members,
        }
        TableStore(self.owners.sparkSession, path).replace(
            {"owners": self.owners, "groups": self.groups}, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupingModel:
        store = TableStore(spark, path)
        return cls(
            owners=store.read("owners"), groups=store.read("groups"), **store.notes
        )

    def generate(self, scale: int = 1, seed: int = 42) -> DataFrame:
        """Generate ``scale`` times the real members, owners and groups with new IDs. Ungrouped members have no type."""
        if not isinstance(scale, int) or scale < 1:
            raise ValueError(
                f"Whole groups can only be made at a whole scale from 1 up, not {scale}"
            )
        num_members = scale * self.members
        draws = RandomDraws(seed, "groupings", "size")

        def explode_fragments(profiles_df: DataFrame) -> DataFrame:
            count_cols = (
                "holders_before",
                "fragments",
                "fragments_before",
                "members_before",
                "size_start",
                "size_count",
            )
            scaled_df = profiles_df.withColumns(
                {name: F.col(name) * scale for name in count_cols}
            )
            indexed_df = explode_intervals(
                scaled_df, "fragments_before", "fragments", "fragment", num_members
            )
            indexed_df = indexed_df.withColumn(
                "nth", F.expr("fragment - fragments_before")
            )
            return indexed_df.withColumn(
                "holder", F.expr("holders_before + nth DIV each")
            )

        group_fragments_df = explode_fragments(self.groups).withColumn(
            "fragment", F.expr("fragment - size_start")
        )
        group_fragments_df = permute_numbers(
            group_fragments_df, "fragment", "size_count", draws
        ).selectExpr(
            "size_start + fragment AS fragment",
            "holder AS group",
            "earlier + nth % each * size AS place",
            "types",
        )
        owner_fragments_df = explode_fragments(self.owners).selectExpr(
            "fragment",
            "holder AS owner",
            "members_before + nth * abs(size) AS first_member",
            "abs(size) AS size",
        )
        paired_df = owner_fragments_df.join(
            materialize(group_fragments_df).hint("merge"), "fragment", "left"
        )
        members_df = explode_intervals(
            paired_df, "first_member", "size", "member", num_members
        )
        id_exprs = [
            f"{string_literal(entity[0].upper())} || lpad({entity}, {self.id_length - 1}, '0')"
            for entity in ("member", "owner", "group")
        ]
        type_expr = "get(filter(types, run -> place + member - first_member < run.up_to), 0).type"
        return members_df.selectExpr(
            *(
                f"{sql} AS {quoted(name)}"
                for sql, name in zip([*id_exprs, type_expr], self.columns)
            )
        )


def _collect_value_counts(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Collect the distinct values and their ``count`` per ``key_col`` into a sorted array named ``<value_col>s``."""
    counts_df = df.groupBy(key_col, value_col).count()
    return counts_df.groupBy(key_col).agg(
        F.expr(f"sort_array(collect_list(struct({value_col}, count))) AS {value_col}s")
    )


def _assign_profile_offsets(profiles_df: DataFrame) -> DataFrame:
    """Compute holder, fragment and member offsets from ``profiles_df``, which has one row per owner or group."""
    counts_df = materialize(
        profiles_df.groupBy(*profiles_df.columns).agg(F.expr("count(*) AS holders"))
    )
    counts_df = running_totals(counts_df, profiles_df.columns, ["holders"])
    member_offset_expr = "aggregate(slice(sizes, 1, place), 0L, (members, run) -> members + run.size * run.count)"
    exploded_df = counts_df.selectExpr(
        "*", "posexplode(sizes) AS (place, run)"
    ).selectExpr(
        "* EXCEPT (sizes, place, run, holders_total)",
        "run.size",
        "run.count AS each",
        f"{member_offset_expr} AS earlier",
        "run.count * holders AS fragments",
        "run.count * holders * abs(run.size) AS members",
    )
    offsets_df = materialize(
        running_totals(
            exploded_df, [F.desc("size"), "holders_before"], ["fragments", "members"]
        )
    )
    size_ranges_df = offsets_df.groupBy("size").agg(
        F.expr("min(fragments_before) AS size_start"),
        F.expr("sum(fragments) AS size_count"),
    )
    return offsets_df.drop("fragments_total", "members_total").join(
        size_ranges_df, "size"
    )


def fit_groupings(
    members_df: DataFrame,
    key: str,
    owner_col: str,
    group_col: str,
    type_col: str,
    real_ids_df: DataFrame | None = None,
) -> GroupingModel:
    """Fit a model to ``members_df``, which has one row per ``key`` with an owner, a nullable group and a type.

    Generated IDs never collide with those in ``members_df`` or in the single column of ``real_ids_df``.
    """
    column_map = {"id": key, "owner": owner_col, "group": group_col, "type": type_col}
    df = materialize(
        members_df.selectExpr(
            *(f"{quoted(column)} AS {alias}" for alias, column in column_map.items())
        )
    )
    fragments_df = df.groupBy("owner", "group").agg(
        F.expr("count(*) * IF(group IS NULL, -1, 1) AS size")
    )
    fragments_df, has_group = materialize(fragments_df), "group IS NOT NULL"
    cumsum_expr = "aggregate(slice(types, 1, n + 1), 0L, (members, other) -> members + other.count)"
    groups_df = _collect_value_counts(
        fragments_df.filter(has_group), "group", "size"
    ).join(_collect_value_counts(df.filter(has_group), "group", "type"), "group")
    groups_df = groups_df.selectExpr(
        "sizes",
        f"transform(types, (run, n) -> struct(run.type, {cumsum_expr} AS up_to)) AS types",
    )
    ids_df = df.selectExpr("explode(array(string(id), string(owner), string(group)))")
    lengths_df = (
        ids_df if real_ids_df is None else ids_df.union(real_ids_df)
    ).selectExpr("collect_set(length(col))")
    (used_lengths,), num_members, owners_df, groups_df = run_concurrently(
        members_df.sparkSession,
        lengths_df.first,
        df.count,
        lambda: _assign_profile_offsets(
            _collect_value_counts(fragments_df, "owner", "size").drop("owner")
        ),
        lambda: _assign_profile_offsets(groups_df),
    )
    id_length = next(
        length
        for length in itertools.count(MIN_ID_LENGTH)
        if length not in used_lengths
    )
    return GroupingModel(
        list(column_map.values()), id_length, num_members, owners_df, groups_df
    )
