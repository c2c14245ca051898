"""Six-stage pipeline that turns private CSV tables into masked, validated synthetic data."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabletwin.model.dataset import DatasetModel, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.model.identifiers import KeyPlan
from tabletwin.operators.discovery import Profile, profile_dataset, row_counts
from tabletwin.operators.exposure import ColumnExposure, audit_exposure
from tabletwin.operators.fidelity import scorecard
from tabletwin.operators.keys import uniqueness
from tabletwin.operators.masking import PrivacyRules, mask_tables, resolve_salt
from tabletwin.operators.number_rules import check_number_rules
from tabletwin.operators.order_rules import check_order_rules
from tabletwin.operators.relationships import match_ratios
from tabletwin.operators.validation import ValidationReport, validate
from tabletwin.plans.settings import Settings
from tabletwin.runtime import run_concurrently, create_local_df
from tabletwin.schema import RelationalSchema, Tables
from tabletwin.sources import files
from tabletwin.sources.csv_export import (
    export_tables,
    read_csv_folder,
    archive_stale_exports,
)
from tabletwin.sources.csv_ingest import StagingArea

logger = logging.getLogger(__name__)

PROFILE_FILE = "profile.json"
SCHEMA_FILE = "schema.json"
PRIVACY_RULES_FILE = "privacy_rules.json"
PROPOSED_RULES_FILE = "proposed_privacy_rules.json"
EXPOSURE_FILE = "reports/exposure.json"
SCORECARD_FILE = "reports/scorecard.json"
ORDER_RULES_FILE = "reports/order_rules.json"
NUMBER_RULES_FILE = "reports/number_rules.json"


class Synthesis:
    """Synthesis pipeline for one dataset. Stages share only files in the work directory, so each can run separately.

    The saved schema and privacy rules are plain JSON and can be edited between stages. Pass ``tables`` when
    the real data is already staged elsewhere, and ``salt`` to override the environment variable.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        tables: Tables | None = None,
        salt: str | None = None,
    ) -> None:
        self.spark, self.settings = spark, settings
        self._tables, self._salt = tables, salt
        self.staging_dir = files.join(settings.work_dir, "staging")
        self.model_dir = files.join(settings.work_dir, "model")
        self.report_dir = files.join(settings.work_dir, "reports")
        self.output_dir = settings.output_dir or files.join(
            settings.work_dir, "synthetic"
        )

    def run(self, inspect: bool = True) -> ValidationReport:
        """Run all stages, failing fast if the salt is missing.

        If ``inspect`` is false, profiling is skipped when all keys and links are declared.
        """
        resolve_salt(self._salt, self.settings.salt_variable)
        if self._tables is None:
            self.ingest()
        self.setup()
        # A fully declared schema doesn't depend on the profile, so profiling can run concurrently with training.
        profiling_tasks = (
            [self.inspect]
            if inspect and self._is_fully_declared(self.real_tables())
            else []
        )
        run_concurrently(self.spark, self.train, *profiling_tasks)
        self.generate()
        return self.validate()

    def ingest(self) -> dict[str, int]:
        """Load the input directory into typed staging tables and return their row counts."""
        settings = self.settings
        if not settings.input_dir:
            raise ValueError("Ingesting needs the setting input_dir.")
        return self.staging().ingest(
            settings.input_dir,
            settings.column_types,
            settings.blanks_as_null,
            recover_quotes=settings.recover_quotes,
        )

    def inspect(self) -> Profile:
        """Profile the staged tables and save their column types, candidate keys and links."""
        profile = profile_dataset(self.real_tables(), self.settings.thresholds)
        self._save(PROFILE_FILE, profile.to_json() | {"basis": self._profile_basis()})
        logger.info(
            "Found %d key candidates and %d links",
            len(profile.candidates),
            len(profile.links),
        )
        return profile

    def setup(self) -> RelationalSchema:
        """Resolve keys and links, preferring declared ones, and save them with column roles and privacy rules.

        If the schema is not fully declared, the tables are profiled (unless the saved profile is up to date) and the
        inferred rules are audited for unmasked identifiers.
        """
        settings = self.settings
        tables = self.real_tables()
        if self._is_fully_declared(tables):
            schema = RelationalSchema.declare(
                tables, settings.primary_keys, settings.links
            )
        else:
            schema = self._current_profile().confirm(
                settings.primary_keys, settings.links
            )
        rules = PrivacyRules.for_schema(
            schema, settings.also_mask, settings.salt_variable, settings.compatible
        )
        self._save(SCHEMA_FILE, schema.to_json())
        self._save(PRIVACY_RULES_FILE, rules.to_json())
        if settings.mask_exposed:
            self._save(PRIVACY_RULES_FILE, self._audited(rules)[1].to_json())
        elif not self._is_fully_declared(tables):
            self.audit()
        return schema

    def audit(self) -> list[ColumnExposure]:
        """Report the identifying text columns that the saved rules leave unmasked, and propose rules that mask them."""
        findings, _ = self._audited(self.privacy_rules())
        if exposed_columns := [
            f"{finding.table_name}.{finding.column_name}"
            for finding in findings
            if finding.exposed
        ]:
            logger.warning(
                "An export will show real values of %s; mask_exposed masks them.",
                ", ".join(exposed_columns),
            )
        return findings

    def train(self) -> None:
        """Fit the model to the staged tables using the saved schema, overwriting any existing model."""
        settings = self.settings
        tables = self.real_tables()
        options = (
            settings.method,
            settings.tied_columns,
            settings.inherited_columns,
            settings.refinements,
        )
        model = fit_dataset(tables, self.schema(), *options)
        model.save(self.model_dir)
        logger.info("Saved the %s model to %s", model.method, self.model_dir)

    def generate(self, only: Collection[str] | None = None) -> dict[str, str]:
        """Generate, mask and export synthetic tables from the saved model and rules, and return each table's path.

        Generation is deterministic, so tables exported by separate calls with ``only`` are consistent. Measure columns
        within a key are resampled instead of masked, as masking would put them out of range. Stale exports are archived.

        The real tables are read only if the model has free text, to replace generated text that matches a rare real
        value. Logs a warning listing any unmasked columns that expose rare real values.
        """
        settings = self.settings
        rules = self.privacy_rules()
        salt, model = rules.salt(self._salt), self.model()
        exposed_columns = [
            f"{t}.{column}"
            for t, column in model.revealing_columns
            if column not in rules.columns.get(t, ())
        ]
        if exposed_columns:
            logger.warning(
                "Exporting rare real values of %s; mask them or make them free text.",
                ", ".join(exposed_columns),
            )
        real_tables = self.real_tables() if model.has_free_text else None
        synthetic_tables = generate(
            model,
            settings.scale,
            settings.seed,
            orphans_as_null=settings.orphans_as_null,
            real=real_tables,
        )
        selected_tables = {
            table: df
            for table, df in synthetic_tables.items()
            if only is None or table in only
        }
        columns_to_mask = {
            t: tuple(
                set(rules.columns.get(t, ())) - KeyPlan.of(model.schema, t).measures
            )
            for t in selected_tables
        }
        paths = export_tables(
            mask_tables(selected_tables, replace(rules, columns=columns_to_mask), salt),
            self.output_dir,
            force=True,
        )
        archive_stale_exports(self.spark, self.output_dir, synthetic_tables)
        return paths

    def validate(self, synthetic: Tables | str | None = None) -> ValidationReport:
        """Validate the export, or ``synthetic`` if given, using the saved links and write the report.

        The export is also checked against the model's order and number rules if those refinements are enabled.
        """
        if synthetic is None and self.settings.refinements.order_rules:
            checks = check_order_rules(
                self.synthetic_tables(), self.model().order_rules
            )
            self._save(
                ORDER_RULES_FILE,
                [rule._asdict() | check._asdict() for rule, check in checks.items()],
            )
        if synthetic is None and self.settings.refinements.number_rules:
            checks = check_number_rules(
                self.synthetic_tables(), self.model().number_rules
            )
            self._save(
                NUMBER_RULES_FILE,
                [rule._asdict() | check._asdict() for rule, check in checks.items()],
            )
        report = validate(
            self.real_tables(),
            self.output_dir if synthetic is None else synthetic,
            self.schema().links,
        )
        report.save(self.spark, self.report_dir)
        logger.info(
            "Columns match: %s; orphan rows: %d",
            report.schema_parity_ok,
            report.orphan_rows,
        )
        return report

    def assess(self) -> DataFrame:
        """Compute and save a fidelity scorecard comparing each exported column and link with the real data."""
        scorecard_table = scorecard(
            self.real_tables(), self.synthetic_tables(), self.schema()
        ).toArrow()
        self._save(SCORECARD_FILE, scorecard_table.to_pylist())
        return self.spark.createDataFrame(scorecard_table)

    def staging(self) -> StagingArea:
        return StagingArea(self.spark, self.staging_dir)

    def real_tables(self) -> Tables:
        return self.staging().tables() if self._tables is None else self._tables

    def synthetic_tables(self) -> Tables:
        return read_csv_folder(self.spark, self.output_dir)

    def profile(self) -> Profile:
        return Profile.from_json(self._load(PROFILE_FILE))

    def schema(self) -> RelationalSchema:
        return RelationalSchema.from_json(self._load(SCHEMA_FILE))

    def privacy_rules(self) -> PrivacyRules:
        return PrivacyRules.from_json(self._load(PRIVACY_RULES_FILE))

    def exposure(self) -> list[ColumnExposure]:
        return [
            ColumnExposure(**finding)
            for finding in self._load(EXPOSURE_FILE)["columns"]
        ]

    def model(self) -> DatasetModel:
        return DatasetModel.load(self.spark, self.model_dir)

    def report(self) -> ValidationReport:
        return ValidationReport.load(self.spark, self.report_dir)

    def describe_schema(self, measure_support: bool = False) -> DataFrame:
        """Return one row of metadata per column, from the saved schema and privacy rules.

        If ``measure_support`` is true, also compute each primary key's ``uniqueness`` and each foreign key's
        minimum ``match_ratio`` from the real data.
        """
        schema = self.schema()
        rules = self.privacy_rules()
        uniqueness_by_key, match_ratio_by_link = {}, {}
        if measure_support:
            tables = self.real_tables()
            keys = [(table, key) for table, key in schema.primary_keys.items() if key]
            uniqueness_by_key, match_ratio_by_link = run_concurrently(
                self.spark,
                lambda: uniqueness(tables, keys),
                lambda: match_ratios(tables, schema.links),
            )
        rows = []
        for table, table_schema in schema.tables.items():
            key = schema.primary_keys[table]
            for column in table_schema.names:
                links = [
                    link
                    for link in schema.links_from(table)
                    if link.child_key == column
                ]
                parents = ",".join(sorted(link.parent for link in links))
                match_ratio = min(
                    (
                        match_ratio_by_link[link]
                        for link in links
                        if link in match_ratio_by_link
                    ),
                    default=None,
                )
                key_uniqueness = (
                    uniqueness_by_key.get((table, key)) if column in key else None
                )
                is_masked = column in rules.columns.get(table, ())
                rows.append(
                    (
                        table,
                        column,
                        column in key,
                        key_uniqueness,
                        parents,
                        match_ratio,
                        schema.role(table, column),
                        is_masked,
                    )
                )
        return create_local_df(
            self.spark,
            rows,
            "table_name string, column_name string, in_primary_key boolean, uniqueness double, parents string, "
            "match_ratio double, role string, masked boolean",
        )

    def describe_outcome(self) -> DataFrame:
        """Summarize a completed run per table: row counts, keys, links, masked columns and validation results."""
        schema = self.schema()
        rules = self.privacy_rules()
        report = self.report()
        staging = self.staging()
        real_counts, rejected_counts, synthetic_counts = run_concurrently(
            self.spark,
            lambda: row_counts(self.real_tables()),
            lambda: dict(staging.quarantine().groupBy("table_name").count().collect()),
            lambda: row_counts(self.synthetic_tables()),
        )
        orphan_counts = dict(report.fk_integrity)
        rows = []
        for table, missing_columns, extra_columns in report.schema_parity:
            link_labels = [link.label for link in schema.links_from(table)]
            metadata = (
                ",".join(schema.primary_keys[table]),
                ",".join(link_labels),
                ",".join(rules.columns.get(table, ())),
            )
            validation_results = (
                not missing_columns and not extra_columns,
                sum(orphan_counts[label] for label in link_labels),
            )
            rows.append(
                (
                    table,
                    real_counts[table],
                    rejected_counts.get(table, 0),
                    *metadata,
                    synthetic_counts.get(table),
                    *validation_results,
                )
            )
        return create_local_df(
            self.spark,
            rows,
            "table_name string, real_rows bigint, rejected_records bigint, primary_key string, links string, "
            "masked_columns string, synthetic_rows bigint, schema_parity_ok boolean, orphan_rows bigint",
        )

    def _audited(
        self, rules: PrivacyRules
    ) -> tuple[list[ColumnExposure], PrivacyRules]:
        free_text_columns = self.settings.refinements.free_text or {}
        tables = {
            table: df.drop(*free_text_columns.get(table, ()))
            for table, df in self.real_tables().items()
        }
        findings = audit_exposure(
            tables, rules, self.settings.thresholds.fk_match_threshold
        )
        exposed_columns = [
            (finding.table_name, finding.column_name)
            for finding in findings
            if finding.exposed
        ]
        proposed_rules = rules.with_identifiers(exposed_columns)
        self._save(
            EXPOSURE_FILE,
            {
                "exposed": list(map(".".join, exposed_columns)),
                "columns": [f._asdict() for f in findings],
            },
        )
        self._save(PROPOSED_RULES_FILE, proposed_rules.to_json())
        return findings, proposed_rules

    def _profile_basis(self) -> dict[str, Any] | None:
        """Return the profile's cache key, or None for caller-supplied tables, whose changes can't be detected."""
        if self._tables is not None:
            return None
        staging = self.staging()
        staged_dirs = [
            part.folder
            for table in staging.latest_delivery
            for part in staging.store.parts[table]
        ]
        return {"staged": staged_dirs, "thresholds": asdict(self.settings.thresholds)}

    def _current_profile(self) -> Profile:
        cache_key = self._profile_basis()
        path = files.join(self.settings.work_dir, PROFILE_FILE)
        is_current = (
            cache_key
            and files.exists(self.spark, path)
            and self._load(PROFILE_FILE).get("basis") == cache_key
        )
        return self.profile() if is_current else self.inspect()

    def _is_fully_declared(self, tables: Tables) -> bool:
        return self.settings.links is not None and set(tables) <= set(
            self.settings.primary_keys
        )

    def _save(self, name: str, content: Any) -> None:
        files.write_json(self.spark, files.join(self.settings.work_dir, name), content)

    def _load(self, name: str) -> Any:
        return files.read_json(self.spark, files.join(self.settings.work_dir, name))
