"""Run one stage, or all of them, with ``python -m tabletwin`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabletwin.operators.demo import write_demo_dataset
from tabletwin.operators.validation import ValidationReport
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.session import build_session
from tabletwin.sources import files

STAGES = (
    "ingest",
    "inspect",
    "setup",
    "audit",
    "train",
    "generate",
    "validate",
    "run",
    "assess",
)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tabletwin", description="Make a masked look-alike of related CSV tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for stage in STAGES:
        stage_parser = subparsers.add_parser(
            stage, help=getattr(Synthesis, stage).__doc__.splitlines()[0]
        )
        stage_parser.add_argument(
            "settings", help="a JSON file with the run's settings"
        )
        if stage in ("generate", "run"):
            stage_parser.add_argument("--scale", type=float, default=argparse.SUPPRESS)
            stage_parser.add_argument("--seed", type=int, default=argparse.SUPPRESS)
    demo_parser = subparsers.add_parser(
        "demo", help="Write demo CSV tables.", argument_default=argparse.SUPPRESS
    )
    demo_parser.add_argument("folder")
    for option in ("accounts", "exceptions", "seed"):
        demo_parser.add_argument(f"--{option}", type=int)
    demo_parser.add_argument(
        "--force", action="store_true", help="replace existing tables"
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Validation findings are reported but do not fail the run."""
    options = vars(_parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabletwin").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")
    if command == "demo":
        write_demo_dataset(spark, **options)
        return
    settings = Settings.from_json(files.read_json(spark, options.pop("settings")))
    result = getattr(
        Synthesis(spark, dataclasses.replace(settings, **options)), command
    )()
    if isinstance(result, ValidationReport):
        print(result.to_markdown())
    elif isinstance(result, DataFrame):
        result.show(result.count(), truncate=False)


if __name__ == "__main__":
    main()
