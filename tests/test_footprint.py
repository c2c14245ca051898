"""Tests that bound materialized data, shuffle volume and per-task memory. All rows are fictitious test data."""

from tabletwin.model import (
    anchors,
    categorical,
    dependencies,
    free_text,
    generation,
    inheritance,
)
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.hierarchy import join_child_aggregates
from tabletwin.operators import counting, expansion, fidelity
from tabletwin.operators.ordering import with_interval_indexes
from tabletwin.operators.profiling import column_dependencies
from tabletwin.schema import Link, RelationalSchema
from tabletwin.sources import csv_records, csv_types
from tabletwin.sources.csv_ingest import StagingArea
from tabletwin.streaming.replay import run_available_now
from tabletwin.streaming.staging import CsvStagingStream
from tests.support import (
    assert_same_rows,
    ks_distance,
    measured_stages,
    physical_plan,
    tuples,
)


def spy_on(monkeypatch, module, name):
    """Patch a module's function and return a list that records the first argument of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda first, *args, **kwargs: calls.append(first)
        or original(first, *args, **kwargs),
    )
    return calls


def test_generation_materializes_narrow_dataframes_for_wide_tables(spark, monkeypatch):
    numeric_exprs = [f"double(hash(id, {n})) AS x{n}" for n in range(6)]
    tables = {
        "up": spark.range(40),
        "down": spark.range(200).selectExpr("id", "id % 37 AS up", *numeric_exprs),
    }
    schema = RelationalSchema.declare(
        tables, {"up": ["id"], "down": ["id"]}, [Link("down", "up", "up", "id")]
    )
    materialized = spy_on(monkeypatch, generation, "materialize")
    assert (
        len(generation.generate(fit_dataset(tables, schema))["down"].dropna().collect())
        == 200
    )
    assert {dtype for df in materialized for _, dtype in df.dtypes} == {"bigint"}
    assert max(len(df.columns) for df in materialized) < len(numeric_exprs)


def test_numeric_values_are_not_materialized_when_dependent_numbers_is_disabled(
    spark, monkeypatch
):
    tables = {
        "t": spark.range(300).selectExpr(
            "string(id % 3) AS name", "string(id % 3) AS code", "id / 7 AS amount"
        )
    }
    materialized = spy_on(monkeypatch, dependencies, "materialize")
    refinements = Refinements(True, dependent_numbers=False)
    assert (
        fit_dataset(tables, RelationalSchema.declare(tables), refinements=refinements)
        .tables["t"]
        .network.conditionals
    )
    assert [df.columns for df in materialized] == [["state_0", "state_1", "state_2"]]


def test_lines_of_large_files_are_stored_with_zstd_compression(
    spark, tmp_path, as_if_large
):
    (tmp_path / "t.csv").write_text("a,b\n" + '1,"x\ny"\n' * 50)
    records = csv_records.read_records(spark, str(tmp_path / "t.csv"))
    assert [row.fields for row in records.where("record_no > 0").collect()] == [
        ["1", "x\ny"]
    ] * 50
    assert {
        path.split(".")[-2]
        for path in records.inputFiles()
        if path.endswith(".parquet")
    } == {"zstd"}


def make_rare_notes_model(spark):
    """Return a fitted model and its source tables, where every word is common but about half the notes are rare."""
    note_expr = "IF(id % 4 = 0, NULL, 'r' || pmod(hash(id), 5) || ' slip ' || pmod(hash(id, 1), 30)) AS note"
    tables = {"t": spark.range(800).selectExpr("id", "id / 7 AS amount", note_expr)}
    schema = RelationalSchema.declare(tables, {"t": ["id"]})
    return (
        fit_dataset(tables, schema, refinements=Refinements(free_text={"t": ["note"]})),
        tables,
    )


def test_text_generation_does_not_materialize_other_columns(spark, monkeypatch):
    model, tables = make_rare_notes_model(spark)
    materialized = spy_on(monkeypatch, free_text, "materialize")
    assert len(tuples(generation.generate(model, real=tables)["t"])) == 800
    assert materialized and not any("amount" in df.columns for df in materialized)


def test_text_replacement_stops_retrying_once_a_candidate_is_optimal(
    spark, monkeypatch
):
    model, tables = make_rare_notes_model(spark)
    materialized = spy_on(monkeypatch, free_text, "materialize")

    def generate_and_count_attempts():
        materialized.clear()
        rows = tuples(generation.generate(model, real=tables)["t"])
        return rows, sum(df.count() for df in materialized if "_try" in df.columns)

    expected, baseline_attempts = generate_and_count_attempts()
    monkeypatch.setattr(free_text, "MIN_TRIES_PER_PASS", 1)
    actual, attempts = generate_and_count_attempts()
    assert_same_rows(actual, expected)
    assert attempts < baseline_attempts / 2


def test_edges_are_not_shuffled_when_few_random_walks_are_pending(spark, monkeypatch):
    model, _ = make_rare_notes_model(spark)
    expected = tuples(generation.generate(model)["t"])
    join_calls = spy_on(monkeypatch, free_text, "join_intervals")
    monkeypatch.setattr(free_text, "MAX_RESIDENT_EDGES", 30)
    assert_same_rows(generation.generate(model)["t"], expected)
    assert not join_calls
    monkeypatch.setattr(free_text, "MAX_BROADCAST_TICKETS", 0)
    assert_same_rows(generation.generate(model)["t"], expected)
    assert join_calls


def test_staging_streams_records_without_sorting(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\n" + "1\nx\n" * 50)
    staging = StagingArea(spark, str(tmp_path / "staging"))
    with measured_stages(spark) as stages:
        assert staging.ingest(str(tmp_path), {"t": spark.range(0).schema}) == {"t": 50}
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert staging.quarantine().count() == 50


def make_sparse_notes(spark):
    """Return the tables and schema for 5,000 notes: 50% null, 10% unique and the rest identical."""
    note_expr = (
        "CASE WHEN id % 10 = 0 THEN string(id) WHEN id % 2 = 0 THEN 'usual' END AS note"
    )
    tables = {"t": spark.range(5_000).selectExpr("id / 7 AS amount", note_expr)}
    return tables, RelationalSchema.declare(tables)


def test_dictionary_join_shuffles_only_rows_with_rare_categories(spark, monkeypatch):
    model = fit_dataset(*make_sparse_notes(spark))
    expected = tuples(generation.generate(model)["t"])
    monkeypatch.setattr(expansion, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(categorical, "MAX_FREQUENT", 10)
    with measured_stages(spark) as stages:
        assert_same_rows(generation.generate(model)["t"], expected)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2_500


def test_nulls_and_common_categories_are_scored_without_a_shuffle(spark, monkeypatch):
    expected = tuples(fit_dataset(*make_sparse_notes(spark)).describe_copulas())
    monkeypatch.setattr(categorical, "MAX_BROADCAST_SCORES", 100)
    monkeypatch.setattr(categorical, "MAX_FREQUENT", 10)
    with measured_stages(spark) as stages:
        assert_same_rows(
            fit_dataset(*make_sparse_notes(spark)).describe_copulas(), expected
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2_500


def test_child_aggregation_shuffles_narrow_rows_and_preaggregates_hot_keys(
    spark, configure
):
    configure({"spark.tabletwin.hotKeyRows": "500"})
    child_df = spark.range(12_000).selectExpr(
        "IF(id < 8000, 0, id % 2000) AS up", "double(hash(id)) AS x"
    )
    aggregates = {f"sum_{n}": f"sum(sin(x + {n}))" for n in range(20)}
    with measured_stages(spark) as stages:
        joined_rows = tuples(
            join_child_aggregates(
                spark.range(2_001), "id", child_df, "up", "size", aggregates
            )
        )
    assert sorted(row[1] for row in joined_rows) == [0, *[2] * 1_999, 8_002]
    partial_sums_bytes = 4_000 * 8 * len(aggregates)
    assert (
        max(stage.shuffleWriteBytes() for stage in stages) < 0.75 * partial_sums_bytes
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 4_000


def test_exact_ks_distance_ranks_only_candidate_values(spark, monkeypatch):
    real_df, synthetic_df = (
        spark.range(4_000).selectExpr(f"hash(id, {n}) * {1 + n / 10}D AS x")
        for n in range(2)
    )
    ranked_dfs = spy_on(monkeypatch, fidelity, "running_totals")
    (result,) = fidelity.numeric_similarity(
        {"t": real_df}, {"t": synthetic_df}, [("t", "x")]
    ).collect()
    real, synthetic = (df.toArrow()["x"].to_numpy() for df in (real_df, synthetic_df))
    assert result.ks_distance == ks_distance(real, synthetic)
    assert (
        result.out_of_range_rows
        == ((synthetic < real.min()) | (synthetic > real.max())).sum()
    )
    assert ranked_dfs[0].count() < 3_000


def test_child_rows_are_compared_per_column_only_when_parent_values_conflict(
    spark, monkeypatch
):
    parent_df = spark.range(101).selectExpr(
        "id % 100 AS id", "string(id) AS a", "string(NULL) AS b"
    )
    child_df = spark.range(102).selectExpr(
        "IF(id = 100, 0, id) AS up", "string(id) AS a", "string(NULL) AS b"
    )
    lookup_inputs = spy_on(monkeypatch, inheritance, "lookup")
    link = Link("down", "up", "up", "id")
    provenance_df = inheritance.Provenance(
        {"up": parent_df, "down": child_df}, link, ("a", "b")
    ).rows
    expected = [("[null,null]", None)] * 101 + [(None, '[["101"],[null]]')]
    assert_same_rows(provenance_df.select("linked", "unlinked"), expected)
    assert max(df.count() for df in lookup_inputs) == 102


def test_many_small_files_are_staged_by_few_tasks(spark, tmp_path):
    stream = CsvStagingStream(
        spark, str(tmp_path / "in"), spark.range(0).schema, str(tmp_path / "staged")
    )
    for n in range(300):
        (tmp_path / "in" / f"{n}.csv").write_text(f"id\n{n}\n")
    with measured_stages(spark) as stages:
        run_available_now(stream.writer)
    assert_same_rows(stream.staged(spark), [(n, n) for n in range(300)])
    assert sum(stage.numTasks() for stage in stages) < 100


def test_type_stats_memory_does_not_grow_with_row_count(spark):
    def measure_peak_memory(num_rows):
        records = spark.range(num_rows, numPartitions=1).selectExpr(
            "array(string(id), 'é' || id, '') AS fields"
        )
        with measured_stages(spark) as stages:
            assert_same_rows(
                csv_types.compute_type_stats(records),
                [(1, "bigint", num_rows, "0"), (2, "string", num_rows, "é0")],
            )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(100_000) <= measure_peak_memory(100)


def test_many_interval_searches_do_not_bloat_codegen(spark):
    values_df = spark.range(-2, 700).selectExpr("nullif(id, -2) AS x")
    indexed_df = with_interval_indexes(
        values_df, {f"cell_{n}": (range(0, 600, 2), "x") for n in range(6)}
    )
    assert_same_rows(
        indexed_df,
        [(x, *[min(max(x or 0, 0) // 2, 299)] * 6) for (x,) in tuples(values_df)],
    )
    assert "shiftleft" not in physical_plan(indexed_df)


def test_lags_are_computed_and_added_in_a_single_join(spark, monkeypatch):
    cases = spark.range(100).selectExpr(
        "id", "date_from_unix_date(int(id * 9)) AS opened"
    )
    items = spark.range(300).selectExpr(
        "id DIV 3 AS up", "date_from_unix_date(int(id * 3)) AS booked"
    )
    tables = {"cases": cases, "items": items}
    join_calls = spy_on(monkeypatch, anchors, "with_parent_times")
    schema = RelationalSchema.declare(
        tables, {"cases": ["id"]}, [Link("items", "up", "cases", "id")]
    )
    (anchor,) = fit_dataset(
        tables, schema, refinements=Refinements(parent_lags=True)
    ).structures
    assert anchor.columns == ["booked"] and len(join_calls) == 1


def test_column_dependencies_shuffle_each_row_once_not_per_column_pair(
    spark, monkeypatch
):
    code_exprs = [
        f"nullif(string(pmod(hash(id, {n}), 9)), '0') AS code_{n}" for n in range(5)
    ]
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "IF(id < 3000, NULL, string(id DIV 2)) AS owner", *code_exprs
    )
    monkeypatch.setattr(counting, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(counting, "MAX_TASK_ROWS", 2_500)
    with measured_stages(spark) as stages:
        actual = tuples(column_dependencies({"t": df}, {"t": df.columns}))
    pdf = df.toArrow().to_pandas().fillna("none")
    conforming_counts = {
        (a, b): int(pdf.value_counts([a, b]).groupby(a).max().sum())
        for a in pdf
        for b in pdf
        if a != b
    }
    assert_same_rows(
        actual,
        [
            ("t", *pair, 12_000 - count, count / 12_000)
            for pair, count in conforming_counts.items()
        ],
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 12_000
