"""Table layouts and the modelling preset.

The schemas describe the tables upstream systems deliver: every reader applies
them explicitly instead of inferring types.  The preset holds the fixed settings of the
loan model (fill constants, power exponent, term splits, tuning grid); callers may
build their own ``Preset`` for other tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import types as T

APPLICATION_FIELDS = [
    "gender", "married", "dependents", "education", "self_employed",
    "applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term",
    "credit_history", "property_area",
]
"""The eleven application attributes, in table order."""

TEXT_CATEGORIES = ["gender", "married", "dependents", "education", "self_employed", "property_area"]
MEASURES = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term"]
MONEY_MEASURES = ["applicant_income", "coapplicant_income", "loan_amount"]
LABEL = "loan_status"
POSITIVE_OUTCOME = "Y"
NEGATIVE_OUTCOME = "N"
OUTCOMES = [POSITIVE_OUTCOME, NEGATIVE_OUTCOME]

_APPLICATION_COLUMNS = [
    T.StructField("loan_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("married", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("self_employed", T.StringType()),
    T.StructField("applicant_income", T.IntegerType()),
    T.StructField("coapplicant_income", T.IntegerType()),
    T.StructField("loan_amount", T.IntegerType()),
    T.StructField("loan_amount_term", T.IntegerType()),
    T.StructField("credit_history", T.IntegerType()),
    T.StructField("property_area", T.StringType()),
]

LOAN_APPLICATIONS_SCHEMA = T.StructType(_APPLICATION_COLUMNS + [
    T.StructField("loan_status", T.StringType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType(_APPLICATION_COLUMNS + [
    T.StructField("branch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

LOAN_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("decision_source", T.StringType()),
])

BRANCHES_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("property_area", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "loan_outcomes": LOAN_OUTCOMES_SCHEMA,
    "branches": BRANCHES_SCHEMA,
}

# Canonical spellings of each category, used when normalising raw text.
CANONICAL_LEVELS = {
    "gender": ["Male", "Female"],
    "married": ["Yes", "No"],
    "dependents": ["0", "1", "2", "3+"],
    "education": ["Graduate", "Not Graduate"],
    "self_employed": ["Yes", "No"],
    "property_area": ["Urban", "Semiurban", "Rural"],
    "loan_status": ["Y", "N"],
}

# Levels compared in the seven independence tests, per attribute; values are matched exactly.
TESTED_LEVELS = {
    "credit_history": ["0", "1"],
    "dependents": ["0", "1", "2", "3+"],
    "education": ["Graduate", "Not Graduate"],
    "gender": ["Female", "Male"],
    "married": ["No", "Yes"],
    "property_area": ["Rural", "Semiurban", "Urban"],
    "self_employed": ["No", "Yes"],
}


@dataclass(frozen=True)
class Preset:
    """Fixed cleaning and modelling settings of the loan model."""

    # Fill constants of the model-ready table, for NULL values only.
    text_fill: dict = field(default_factory=lambda: {
        "gender": "Male", "married": "Yes", "dependents": "2", "education": "Graduate",
        "self_employed": "No", "property_area": "Semiurban",
    })
    credit_history_fill: float = 1.0
    term_fill: int = 360
    income_fill: dict = field(default_factory=lambda: {
        "applicant_income": 3812.5, "coapplicant_income": 1239.5, "loan_amount": 126.0,
    })
    # Fill constants of the exploration step, before the correlation matrix.
    exploration_fill: dict = field(default_factory=lambda: {
        "applicant_income": 4583.0, "coapplicant_income": 240.0, "loan_amount": 133.0,
        "loan_amount_term": 360.0,
    })
    # Exponent of the power transform (deliberately not an exact cube root).
    power_exponent: float = 0.3333
    power_prefix: str = "cube_root_"
    # Left-closed loan-term bucket edges.
    term_splits: tuple = (-math.inf, 150.0, 200.0, 350.0, 450.0, math.inf)
    selector_top_k: int = 7
    max_iter: int = 20
    reg_params: tuple = (0.1, 0.01, 0.001)
    elastic_net_params: tuple = (0.1, 0.3, 0.5)
    num_folds: int = 5
    validation_share: float = 0.2
    split_seed: str = "lendwise-split-11"
    fold_seed: str = "lendwise-folds-11"


PRESET = Preset()

CANDIDATE_FEATURES = [
    "gender_idx", "married_idx", "dependents_idx", "education_idx", "self_employed_idx",
    "property_area_idx", "credit_history", "term_bucket",
]
"""Categorical model candidates, in selector order."""

ENCODED_FEATURES = CANDIDATE_FEATURES + ["cube_root_applicant_income", "cube_root_coapplicant_income"]
"""The ten numeric inputs of the encoded training table, in order."""
