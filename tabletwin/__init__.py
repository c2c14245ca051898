"""Profile, synthesize, mask and validate relational data on Spark."""

import sys

from pyspark import cloudpickle

from tabletwin.model.dataset import DatasetModel, Refinements, fit_dataset
from tabletwin.model.generation import generate, sample_like
from tabletwin.operators.demo import demo_dataset
from tabletwin.operators.discovery import Thresholds, profile_dataset
from tabletwin.operators.fidelity import scorecard
from tabletwin.operators.masking import PrivacyRules, mask_tables
from tabletwin.operators.validation import validate
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.schema import Link, RelationalSchema
from tabletwin.session import build_session, local_session

__all__ = [
    "DatasetModel",
    "Link",
    "PrivacyRules",
    "Refinements",
    "RelationalSchema",
    "Settings",
    "Synthesis",
    "Thresholds",
    "build_session",
    "demo_dataset",
    "fit_dataset",
    "generate",
    "local_session",
    "mask_tables",
    "profile_dataset",
    "sample_like",
    "scorecard",
    "validate",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
