"""Detect credentials in documents, using a trigram index to select the candidates for each rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.llm import spans, trigrams
from tabletwin.llm.columns import row_struct
from tabletwin.runtime import broadcast_if_small

MAX_BROADCAST_BIT_SETS = 4_000_000


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports matches of the Java regex ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Generic credential patterns, followed by the documented formats of widely used tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----",
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


def _find_rule_spans(rule: SecretRule, is_candidate: Column) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return F.length(secret) >= rule.min_length

    def to_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    rule_spans = F.transform(
        F.filter(spans.find_matches(F.col("row.text"), rule.pattern), meets_min_length),
        to_span,
    )
    return F.when(is_candidate, rule_spans).otherwise(F.array())


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct with its detected ``spans``."""
    queries = {rule: trigrams.query_for(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    rows = docs.select(row_struct(docs), "doc_id")
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if index_queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams for query in index_queries.values())
            )
            index = trigrams.build_index(docs.select("doc_id", "text"), query_trigrams)
        blocks = trigrams.search_index(index, list(index_queries.values()))
        blocks = broadcast_if_small(
            blocks, MAX_BROADCAST_BIT_SETS // (len(index_queries) + 1)
        )
        rows = rows.withColumn("block", trigrams.block_of(F.col("doc_id"))).join(
            blocks, "block", "left"
        )
        for i, rule in enumerate(index_queries):
            is_candidate[rule] = (
                F.col("candidates")[i].bitwiseAND(trigrams.bit_of(F.col("doc_id"))) != 0
            )
    secret_spans = spans.merge_by_start(
        [_find_rule_spans(rule, is_candidate[rule]) for rule in rules]
    )
    return rows.select("row", secret_spans.alias("spans"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans`` of ``(start, end, kind)``, sorted by start and then by rule.

    Each rule scans only the candidates that its trigram query selects from ``index``; a rule with no required
    trigram scans every text. If no index is given, one is built for just the trigrams that the rules need.

    Matches are leftmost and non-overlapping per rule, and matches that are too short are dropped without a retry.
    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows and rows with a null id
    each get their own result. Empty input produces empty output, and other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    also: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace the spans of :func:`find_secrets` by marks such as ``[HEX]``. Rows, nulls and other columns stay.

    ``also`` may find further spans in a text. They go in the same step, so that neither kind can break the other up
    and leave a part of it readable.
    """
    text = F.col("row.text")
    all_spans = F.col("spans")
    if also:
        extra_spans = F.transform(
            also(text),
            lambda span: F.struct(
                *(span[x].alias(x) for x in ("start", "end", "kind"))
            ),
        )
        all_spans = spans.merge_by_start([all_spans, extra_spans])
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns} | {
        "text": spans.redact_spans(text, all_spans)
    }
    return _with_spans(docs, rules, None).select(
        *(column.alias(name) for name, column in columns.items())
    )
