"""Reference SQL for DuckDB, by query name, over the input tables registered as views.

Each statement states what its query returns; it lives beside the query's
code and is collected here so tests can run them all.
"""

from tessella.operators.corpus import (
    CLASS_LABELS_SQL,
    CORPUS_FILES_SQL,
    EXCLUDED_FILES_SQL,
    LISTING_VERSIONS_SQL,
)
from tessella.plans.evaluation import (
    APPROX_AREA_UNDER_PR_SQL,
    APPROX_AREA_UNDER_ROC_SQL,
    AREA_UNDER_PR_SQL,
    AREA_UNDER_ROC_SQL,
    CLASSIFICATION_RATIOS_SQL,
    CONFUSION_COUNTS_SQL,
    CONFUSION_MATRIX_SQL,
    CURVE_POINTS_SQL,
    EVALUATION_SQL,
    LEADERBOARD_SQL,
    MARGIN_AREAS_SQL,
)
from tessella.plans.search import (
    AXIS_VALUES_SQL,
    CANDIDATE_COUNTS_SQL,
    PARAM_GRID_SQL,
    RUN_VALIDATION_SQL,
)

ORACLE_SQL = {
    "list_corpus": CORPUS_FILES_SQL,
    "excluded_files": EXCLUDED_FILES_SQL,
    "index_labels": CLASS_LABELS_SQL,
    "listing_versions": LISTING_VERSIONS_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "classification_ratios": CLASSIFICATION_RATIOS_SQL,
    "area_under_roc": AREA_UNDER_ROC_SQL,
    "area_under_pr": AREA_UNDER_PR_SQL,
    "margin_areas": MARGIN_AREAS_SQL,
    "curve_points": CURVE_POINTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "approx_area_under_roc": APPROX_AREA_UNDER_ROC_SQL,
    "approx_area_under_pr": APPROX_AREA_UNDER_PR_SQL,
    "run_leaderboard": LEADERBOARD_SQL,
    "evaluate_job": EVALUATION_SQL,
    "validate_search_runs": RUN_VALIDATION_SQL,
    "param_grid": PARAM_GRID_SQL,
    "axis_values": AXIS_VALUES_SQL,
    "candidate_counts": CANDIDATE_COUNTS_SQL,
}
