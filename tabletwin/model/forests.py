"""Model self-referencing tables, such as deals that reference earlier deals.

The source rows form a forest, modeled as a multi-type branching process. A row's *stratum* consists of its depth, the
log2 bucket of its subtree size and its values in the inherited columns. Its *node type* (the ``kind`` column) is its
stratum plus its child count. The model stores row counts by stratum and parent node type.

Generation scales these counts to the target row count, distributes each stratum's rows across the parents, and assigns
their child counts at random. Counts are allocated proportionally rather than sampled, which preserves outliers such as
the deepest chain or a parent with a third of all rows, and lets all depths be generated in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_join_key
from tabletwin.model import categorical
from tabletwin.model.reshaping import GeneratedTables, Reshaped
from tabletwin.operators.ancestry import compute_ancestry
from tabletwin.operators.expansion import explode_intervals
from tabletwin.operators.ordering import running_totals, permute_numbers
from tabletwin.operators.skew import lookup
from tabletwin.runtime import materialize
from tabletwin.schema import Link


@dataclass(frozen=True)
class Forest:
    """Fitted tree structure of a self-referencing foreign key.

    Attributes:
        link: The self-referencing link.
        passed_down: DDL schema of the inherited columns, whose values depend on the parent's values.
        nodes: Source row count. Rows are indexed by stratum, in order of increasing depth.
        blocks: One row per stratum and parent node type. The block, its stratum and the parent node type each cover
            an index range given by ``start`` and ``rows``; ``slot`` counts that type's children in earlier blocks.
    """

    link: Link
    passed_down: str
    nodes: int
    blocks: DataFrame

    @property
    def table(self) -> str:
        return self.link.child_table

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Assign each row to a random node in the forest, then add its foreign key and inherited columns."""
        numbered = generated.tables[self.table]
        draws = RandomDraws(generated.seed, self.link.label, "_row")
        rows = materialize(numbered.shuffled(draws, "_node").rows)
        keys = rows.selectExpr(
            "_node AS _parent",
            f"{quoted(self.link.parent_key)} AS {quoted(self.link.child_key)}",
        )
        edges = lookup(materialize(self._edges(numbered.count, draws)), keys, "_parent")
        fields = StructType.fromDDL(self.passed_down).fields if self.passed_down else []
        values = {
            field.name: F.expr(sql)
            for field, sql in zip(fields, categorical.decode("_value", fields))
        }
        return (
            rows.join(edges, "_node", "left")
            .withColumns(values)
            .drop("_node", "_parent", "_value")
        )

    def _edges(self, count: int, draws: RandomDraws) -> DataFrame:
        """Return one row per ``_node`` in ``[0, count)`` with a lower ``_parent`` index, which is negative for roots.

        If downscaling leaves a parent node type empty, its children attach to the preceding row, which is no deeper.
        """

        def scale_sql(expr: str) -> str:
            return (
                f"(CAST({expr} AS DECIMAL(38, 0)) * {count} DIV {max(1, self.nodes)})"
            )

        range_exprs = [
            f"{sql} AS {prefix}_{suffix}"
            for prefix in ("own", "stratum", "parent")
            for suffix, sql in (
                ("start", scale_sql(f"{prefix}_start")),
                (
                    "rows",
                    f"{scale_sql(f'{prefix}_start + {prefix}_rows')} - {scale_sql(f'{prefix}_start')}",
                ),
            )
        ]
        blocks = self.blocks.selectExpr(
            "value", f"{scale_sql('slot')} AS slot", *range_exprs
        )
        positions = explode_intervals(
            blocks, "own_start", "own_rows", "number", count
        ).selectExpr(
            "*",
            "number - stratum_start AS place",
            "slot + number - own_start AS turn",
            "greatest(parent_rows, 1) AS pool",
        )
        positions = permute_numbers(
            positions, "place", "stratum_rows", draws.per("stratum_start")
        )
        offset_sql = (
            f"pmod({draws.per('parent_start, turn DIV pool').bits('rotation')}, pool)"
        )
        parent_sql = (
            f"parent_start + IF(parent_rows = 0, -1, (turn + {offset_sql}) % pool)"
        )
        return positions.selectExpr(
            "stratum_start + place AS _node",
            f"coalesce({parent_sql}, -1 - number) AS _parent",
            "value AS _value",
        )


def fit_forest(
    df: DataFrame, link: Link, inherited_columns: Sequence[str] = ()
) -> Forest:
    """Fit a forest model to ``link``. Orphan rows and rows in a cycle are treated as roots."""
    fields = [df.schema[column] for column in inherited_columns]
    join_key = as_join_key(df.schema[link.parent_key], df.schema[link.child_key])
    value_sql = categorical.encode(*fields) if fields else "''"
    values = df.groupBy(F.expr(f"{join_key} AS node")).agg(
        F.expr(f"min({value_sql}) AS value")
    )
    ancestry = materialize(compute_ancestry(df, link.parent_key, link.child_key))
    fanout = ancestry.groupBy(F.col("parent").alias("node")).agg(
        F.expr("count(*) AS children")
    )
    stratum = "struct(depth, ceil(log2(size - 0.5D)) AS octave, value) AS stratum"
    kind = f"struct({stratum}, coalesce(children, 0) AS children) AS kind"
    nodes = materialize(
        ancestry.join(values, "node")
        .join(fanout, "node", "left")
        .selectExpr("node", "parent", kind)
    )

    node_types = running_totals(nodes.groupBy("kind").count(), ["kind"], ["count"])
    parents = lookup(
        nodes.selectExpr("node AS parent", "kind").filter("kind.children > 0"),
        node_types,
        "kind",
    )
    parents = parents.selectExpr(
        "parent", "count_before AS parent_start", "count AS parent_rows"
    )
    block_counts = (
        lookup(nodes, parents, "parent")
        .groupBy("kind.stratum", "parent_start", "parent_rows")
        .count()
    )
    parent_type_window = "OVER (PARTITION BY coalesce(parent_start, -1 - count_before) ORDER BY count_before)"
    blocks = running_totals(
        materialize(block_counts), ["stratum", "parent_start"], ["count"]
    ).selectExpr(
        "stratum.value",
        "count_before AS own_start",
        "count AS own_rows",
        "min(count_before) OVER (PARTITION BY stratum) AS stratum_start",
        "sum(count) OVER (PARTITION BY stratum) AS stratum_rows",
        "parent_start",
        "parent_rows",
        f"sum(count) {parent_type_window} - count AS slot",
    )
    return Forest(
        link,
        StructType(fields).toDDL() if fields else "",
        nodes.count(),
        materialize(blocks),
    )


def extract_self_references(
    real: Reshaped, inherited: Mapping[str, Sequence[str]]
) -> Reshaped:
    """Fit a forest model to each self-referencing link. ``inherited`` lists each link's inherited columns, if any."""
    for link in (
        link for link in real.schema.links if link.child_table == link.parent_table
    ):
        df = real.tables[link.child_table]
        inherited_columns = inherited.get(link.child, ())
        if not real.can_unlink(link) or set(inherited_columns) & set(
            real.schema.id_columns(link.child_table)
        ):
            raise ValueError(
                f"The reference and the inherited columns of {link.label} may belong to no other key"
            )
        real = real.unlinked(
            fit_forest(df, link, inherited_columns), link, *inherited_columns
        )
    return real
