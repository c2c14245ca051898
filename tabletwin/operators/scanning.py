"""Scan source code for patterns that could exfiltrate private data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.text import WHITESPACE, split_lines, strip_trailing_whitespace
from tabletwin.runtime import materialize

IMPORT_RULE = "import"
IMPORT_PATTERN = rf"\A{WHITESPACE}*+(?:from|import){WHITESPACE}++([A-Za-z0-9_.]+)"


@dataclass(frozen=True)
class DenyList:
    """Disallowed network modules and substrings that indicate a URL or credential."""

    modules: tuple[str, ...] = (
        "requests",
        "httpx",
        "urllib",
        "socket",
        "aiohttp",
        "boto3",
        "google.generativeai",
        "openai",
    )
    markers: tuple[str, ...] = ("http://", "https://", "api_key", "Authorization:")

    def rules_matching(self, line: Column) -> Column:
        """Return the rules a line violates: 'import' for a denied module, plus each marker it contains."""
        module = F.regexp_extract(line, IMPORT_PATTERN, 1)
        is_denied_module = module.isin(*self.modules) | F.substring_index(
            module, ".", 1
        ).isin(*self.modules)
        is_denied_import = (
            line.contains("import") | line.contains("from")
        ) & is_denied_module
        violations = [
            F.when(is_denied_import, IMPORT_RULE),
            *(F.when(line.contains(marker), marker) for marker in self.markers),
        ]
        return F.array_compact(F.array(*violations))


class ScanResult(NamedTuple):
    passed: bool
    findings: DataFrame


def scan_text(
    df: DataFrame, text_col: str, deny_list: DenyList = DenyList()
) -> DataFrame:
    """One row per line of ``text`` and rule it breaks: the other columns, ``line_no``, ``rule``, ``line_text``."""
    lines_df = df.select(
        "*", F.posexplode(split_lines(text_col)).alias("_place", "_line")
    ).drop(text_col)
    return lines_df.select(
        "*",
        (F.col("_place") + 1).alias("line_no"),
        F.explode(deny_list.rules_matching(F.col("_line"))).alias("rule"),
        strip_trailing_whitespace("_line").alias("line_text"),
    ).drop("_place", "_line")


def run_security_check(
    df: DataFrame, text_col: str, deny_list: DenyList = DenyList()
) -> ScanResult:
    """Run the scan once and materialize the findings. The check passes only if there are none."""
    findings_df = materialize(scan_text(df, text_col, deny_list))
    return ScanResult(findings_df.isEmpty(), findings_df)


def count_rule_violations(
    df: DataFrame, text_col: str, script_id_col: str, deny_list: DenyList = DenyList()
) -> DataFrame:
    """Count the lines and scripts that violate each rule, and report the lowest violating script ID.

    Lines are counted within each script's row, so the query needs only one aggregation and supports streaming.
    """
    violations = F.flatten(
        F.transform(split_lines(text_col), lambda line: deny_list.rules_matching(line))
    )
    counts_expr = "transform(array_distinct(hits), rule -> struct(rule, size(filter(hits, hit -> hit = rule)) AS lines))"
    return (
        df.select(F.col(script_id_col).alias("script"), violations.alias("hits"))
        .selectExpr("script", f"inline({counts_expr})")
        .groupBy("rule")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(*) AS script_count"),
            F.expr("min(script) AS first_script_id"),
        )
    )
