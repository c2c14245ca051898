"""Generate child rows from generated parent rows, with a valid foreign key on every link."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.model.families import Families, NumberedRows, assign_parents
from tabletwin.operators.expansion import explode_intervals
from tabletwin.operators.ordering import running_totals_by_share, permute_numbers
from tabletwin.runtime import materialize

MAX_BROADCAST_PARTNERS = 100_000


@dataclass(frozen=True)
class ParentPool:
    """The generated parent rows for one link, and the link's constraints on child rows.

    Attributes:
        parents: Parent rows with the columns that children inherit, and ``_rank``, their rank by family size.
        families: Fan-out distribution of the real link.
        draws: Link-specific random draws, per parent row.
        unique: Whether each parent is limited to one child.
        unlinked_rows: Number of real child rows without a parent, if generated rows may also lack one.
        row_bytes: Upper bound on the size of a parent row, if known.
    """

    parents: NumberedRows
    families: Families
    draws: RandomDraws
    unique: bool
    unlinked_rows: int
    row_bytes: int | None

    def ranked_children(self, max_children: int | None) -> NumberedRows:
        """Generate child rows matching the real fan-out at each parent rank, capped at ``max_children`` per parent."""
        fanout = (
            self.families
            if max_children is None
            else self.families.capped(max_children)
        )
        child_count = (
            self.parents.count * fanout.linked_rows // max(1, fanout.parent_keys)
        )
        return _expand_to_children(fanout.allot(self.parents, child_count), child_count)

    def drawn_children(
        self, max_children: int | None, histogram_df: DataFrame
    ) -> NumberedRows:
        """Generate child rows, sampling each parent's fan-out from ``histogram_df``, capped at ``max_children``."""
        sized_df = self.families.draw_sizes(
            self.parents.rows.drop("_rank"), histogram_df, self.draws
        )
        if max_children is not None:
            sized_df = sized_df.withColumn(
                "_size", F.least("_size", F.lit(max_children))
            )
        sized_df = materialize(sized_df)
        child_count = sized_df.agg(F.sum("_size")).first()[0] or 0
        parent_count = self.parents.count
        offsets_df = running_totals_by_share(
            sized_df, f"_row / {max(1, parent_count)}", "_row", "_size", parent_count
        )
        return _expand_to_children(
            offsets_df.withColumnRenamed("_size_before", "_first").drop("_size_total"),
            child_count,
        )

    def room_for(self, child_count: int) -> int:
        """Return how many of ``child_count`` rows can be assigned a parent."""
        if self.unique or not self.parents.count:
            return min(child_count, self.parents.count)
        return child_count

    def adopt(self, children: NumberedRows) -> DataFrame:
        """Assign parents to existing rows, preserving the real link's skew and fraction of unlinked rows."""
        real_row_count = max(1, self.unlinked_rows + self.families.linked_rows)
        linked_count = self.room_for(
            children.count - children.count * self.unlinked_rows // real_row_count
        )
        fanout = (
            Families.one_each(linked_count, self.parents.count)
            if self.unique
            else self.families
        )
        allocated_parents = NumberedRows(
            fanout.allot(self.parents, linked_count), self.parents.count
        )
        return assign_parents(
            children, allocated_parents, linked_count, self.draws, self.row_bytes
        )

    def pair_with(self, children_df: DataFrame) -> DataFrame:
        """Assign distinct parents from this pool to siblings, using a separate random permutation per family."""
        family_draws = self.draws.per("_row - _line")
        indexed_df = children_df.withColumn("_partner", F.col("_line"))
        indexed_df = permute_numbers(
            indexed_df, "_partner", self.parents.count, family_draws
        )
        parents_df = self.parents.rows.withColumnRenamed("_row", "_partner").drop(
            "_rank"
        )
        parents_df = (
            F.broadcast(parents_df)
            if self.parents.count <= MAX_BROADCAST_PARTNERS
            else parents_df.hint("merge")
        )
        return indexed_df.join(parents_df, "_partner", "left").drop("_partner")


def _expand_to_children(parents_df: DataFrame, child_count: int) -> NumberedRows:
    """Explode each parent's interval into child rows, with ``_line`` as the zero-based index within the family."""
    children_df = explode_intervals(
        parents_df.drop("_row"), "_first", "_size", "_row", child_count
    )
    return NumberedRows(
        children_df.selectExpr("* EXCEPT (_first, _size)", "_row - _first AS _line"),
        child_count,
    )
