"""Search runs: validating their settings, expanding their grids and building their pools.

A search run (``search_runs``) asks to train and select a model: a corpus,
backbones, classifier families, an axis (min, max, num) per tuned parameter,
a per-class cap, split weights and a fold count.  Runs are checked before
any image is read; the accepted ones expand into candidate models and into
the labelled, split and folded rows their tuning reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.hashing import file_key, fold_of, is_train
from tessella.operators.corpus import index_labels
from tessella.operators.selection import pool_filter, ranked_files, with_validity
from tessella.plans.evaluation import name_list
from tessella.sources.listing import CORPORA_PREFIX

# Backbones whose features need no downloaded weights: block means of grey levels.
STAND_IN_BACKBONES = ("grid2", "grid4")
# Pretrained backbones, usable only with a network file supplied by the user.
PRETRAINED_BACKBONES = ("inception_v3", "vgg16", "vgg19", "xception", "resnet50")
KNOWN_BACKBONES = PRETRAINED_BACKBONES + STAND_IN_BACKBONES
FAMILIES = ("logistic_regression", "random_forest", "decision_tree", "linear_svc")

# Tuned axes per family, outermost first: (axis column prefix, parameter, integer?).
FAMILY_AXES = {
    "logistic_regression": (
        ("logistic_maxiter", "max_iter", True),
        ("logistic_regparam", "reg_param", False),
        ("logistic_elasticnetparam", "elastic_net_param", False),
    ),
    "random_forest": (("randomforest_numtrees", "num_trees", True),),
    "decision_tree": (),
    "linear_svc": (
        ("lsvc_maxiter", "max_iter", True),
        ("lsvc_regparam", "reg_param", False),
    ),
}

AXES = tuple(
    (family, prefix, integer)
    for family, axes in FAMILY_AXES.items()
    for prefix, _, integer in axes
)


def _names(col: str) -> Column:
    return F.array_distinct(name_list(F.col(col)))


def _has(names: Column, value: str) -> Column:
    return F.array_contains(names, F.lit(value))


def _axis_complete(prefix: str) -> Column:
    return (
        F.col(f"{prefix}_min").isNotNull()
        & F.col(f"{prefix}_max").isNotNull()
        & F.col(f"{prefix}_num").isNotNull()
    )


def _whole_positive(col: Column) -> Column:
    return (col >= 1) & (col == F.floor(col))


def validate_search_runs(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Every run with ``accepted`` and the sorted list of reasons it cannot run."""
    classes = index_labels(listing, prefix).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("_classes")
    )
    runs = search_runs.join(classes, "corpus", "left")
    backbones = _names("featurizer_names")
    families = _names("classifier_names")
    known_b = F.array(*[F.lit(b) for b in KNOWN_BACKBONES])
    pretrained = F.array(*[F.lit(b) for b in PRETRAINED_BACKBONES])
    known_f = F.array(*[F.lit(f) for f in FAMILIES])
    missing = F.lit(False)
    bad_num = F.lit(False)
    for family, axis_prefix, _ in AXES:
        chosen = _has(families, family)
        missing = missing | (chosen & ~_axis_complete(axis_prefix))
        num = F.col(f"{axis_prefix}_num")
        bad_num = bad_num | (chosen & num.isNotNull() & ~_whole_positive(num))
    checks = [
        ("no_backbone", F.size(backbones) == 0),
        ("no_family", F.size(families) == 0),
        ("unknown_backbone", F.size(F.array_except(backbones, known_b)) > 0),
        ("no_weights", F.size(F.array_intersect(backbones, pretrained)) > 0),
        ("unknown_family", F.size(F.array_except(families, known_f)) > 0),
        ("missing_axis", missing),
        ("bad_num", bad_num),
        ("negative_cap", F.col("images_num").isNull() | (F.col("images_num") < 0)),
        (
            "bad_weights",
            ~(F.coalesce(F.col("train_ratio") > 0, F.lit(False))
              & F.coalesce(F.col("test_ratio") > 0, F.lit(False))),
        ),
        ("bad_folds", ~F.coalesce(F.col("fold_num") >= 2, F.lit(False))),
        ("not_two_classes", ~F.coalesce(F.col("_classes") == 2, F.lit(False))),
    ]
    reasons = F.array_sort(
        F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
            lambda x: x.isNotNull(),
        )
    )
    return runs.select(
        "run_id", (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons")
    )


def accepted_runs(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """The search runs that pass validation, with their name lists parsed."""
    verdicts = validate_search_runs(search_runs, listing, prefix).where("accepted")
    return with_name_lists(search_runs.join(verdicts.select("run_id"), "run_id", "left_semi"))


def with_name_lists(search_runs: DataFrame) -> DataFrame:
    return search_runs.withColumns(
        {"backbones": _names("featurizer_names"), "families": _names("classifier_names")}
    )


def axis_grid(prefix: str, integer: bool) -> Column:
    """Values of the axis (min, max, num): num evenly spaced values from min to
    max, ends included; integer axes are rounded half up and deduplicated,
    keeping first occurrences."""
    lo, hi, num = (F.col(f"{prefix}_{p}") for p in ("min", "max", "num"))
    count = num.cast("int")
    step = (hi - lo) / (count - 1).cast("double")
    values = F.when(count == 1, F.array(lo)).otherwise(
        F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda i: F.when(i == count - 1, hi).otherwise(lo + i.cast("double") * step),
        )
    )
    if integer:
        values = F.array_distinct(F.transform(values, lambda v: F.floor(v + 0.5).cast("double")))
    return values


def param_grid(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Ordered candidates of each accepted run: families in the order named,
    then backbones in the order named, then the family's axes, last fastest."""
    return grid_of(accepted_runs(search_runs, listing, prefix))


def grid_of(runs: DataFrame) -> DataFrame:
    """``param_grid`` of runs that are known to be valid."""
    axis_values = {p: axis_grid(p, integer) for _, p, integer in AXES}
    with_family = runs.select(
        "run_id", "backbones", *[axis_values[p].alias(p) for _, p, _ in AXES],
        F.posexplode("families").alias("_fi", "family"),
    )
    with_backbone = with_family.select("*", F.posexplode("backbones").alias("_bi", "backbone"))
    nothing = F.array(F.lit(None).cast("double"))

    def slot(position: int) -> Column:
        expr = None
        for family, axes in FAMILY_AXES.items():
            if len(axes) > position:
                cond = F.col("family") == family
                value = F.col(axes[position][0])
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr.otherwise(nothing)

    grid = with_backbone
    for position in range(3):
        grid = grid.select("*", F.posexplode(slot(position)).alias(f"_p{position}", f"_a{position}"))
    order = Window.partitionBy("run_id").orderBy("_fi", "_bi", "_p0", "_p1", "_p2")
    fam = F.col("family")
    return grid.select(
        "run_id",
        (F.row_number().over(order) - 1).cast("int").alias("candidate_id"),
        "backbone",
        "family",
        F.when(fam.isin("logistic_regression", "linear_svc"), F.col("_a0")).cast("int").alias("max_iter"),
        F.when(fam.isin("logistic_regression", "linear_svc"), F.col("_a1")).alias("reg_param"),
        F.when(fam == "logistic_regression", F.col("_a2")).alias("elastic_net_param"),
        F.when(fam == "random_forest", F.col("_a0")).cast("int").alias("num_trees"),
    )


def axis_values(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """One row per (run, axis) of each chosen family, with the values the grid uses."""
    runs = accepted_runs(search_runs, listing, prefix)
    entries = F.array(
        *[
            F.when(
                _has(F.col("families"), family),
                F.struct(
                    F.lit(p).alias("axis"),
                    F.col(f"{p}_min").alias("min"),
                    F.col(f"{p}_max").alias("max"),
                    F.col(f"{p}_num").alias("num"),
                    axis_grid(p, integer).alias("grid_values"),
                ),
            )
            for family, p, integer in AXES
        ]
    )
    exploded = runs.select("run_id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return exploded.select("run_id", "e.axis", "e.min", "e.max", "e.num", "e.grid_values")


def candidate_counts(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Candidates per accepted run and the fits its search costs (folds x candidates + 1)."""
    runs = accepted_runs(search_runs, listing, prefix)
    grid = param_grid(search_runs, listing, prefix).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("candidates")
    )
    return runs.join(grid, "run_id", "left").select(
        "run_id",
        F.size("backbones").cast("int").alias("backbones"),
        F.size("families").cast("int").alias("families"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        (F.col("fold_num").cast("bigint") * F.coalesce("candidates", F.lit(0)) + 1).alias("fits"),
    )


def training_pool(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """For every accepted run: its capped valid images, labels, split and folds.

    File ranks are computed once per corpus and shared by all runs; the
    accepted runs form a small table joined to the files by corpus.
    """
    return pool_of(accepted_runs(search_runs, listing, prefix), listing, prefix)


def pool_of(runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """``training_pool`` of runs that are known to be valid."""
    runs = runs.select("run_id", "corpus", "images_num", "train_ratio", "test_ratio", "fold_num")
    files = ranked_files(listing, prefix)
    labels = index_labels(listing, prefix).select("corpus", "class_name", "label")
    pooled = files.join(runs, "corpus").where(
        pool_filter(F.col("rank"), F.col("images_num"))
    )
    valid = with_validity(pooled, listing, prefix).where(F.col("valid"))
    labelled = valid.join(labels, ["corpus", "class_name"])
    train = is_train(file_key(), F.col("train_ratio"), F.col("test_ratio"))
    return labelled.select(
        "run_id",
        "path",
        "class_name",
        "label",
        F.when(train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(train, fold_of(file_key(), F.col("fold_num"))).alias("fold"),
    )


def split_sizes(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Train and test images per class for each accepted run."""
    pool = training_pool(search_runs, listing, prefix)
    return pool.groupBy("run_id", "class_name", "split").agg(
        F.first("label").alias("label"), F.count(F.lit(1)).alias("images")
    )


def fold_sizes(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Rows each fold validates and trains on, for every fold of each accepted run."""
    runs = accepted_runs(search_runs, listing, prefix).select("run_id", "fold_num")
    train = training_pool(search_runs, listing, prefix).where(F.col("split") == "train")
    per_fold = train.groupBy("run_id", "fold").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("label") == 1).alias("_pos")
    )
    totals = train.groupBy("run_id").agg(F.count(F.lit(1)).alias("_train"))
    folds = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("fold_num") - 1)).alias("fold"))
    joined = folds.join(per_fold, ["run_id", "fold"], "left").join(totals, "run_id", "left")
    validation = F.coalesce("_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        F.col("fold").cast("int").alias("fold"),
        validation.alias("validation_rows"),
        (F.coalesce("_train", F.lit(0)) - validation).cast("bigint").alias("training_rows"),
        F.coalesce("_pos", F.lit(0)).cast("bigint").alias("positives"),
    )


# Reference SQL (DuckDB, over ``search_runs`` and ``image_files``) for run
# validation and the grid; tests compare the operators with it.


def _sql_names(col: str) -> str:
    return rf"list_filter(string_split_regex(trim(coalesce({col}, '')), '\s+'), lambda x: x <> '')"


def _sql_in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _sql_axis_checks() -> tuple[str, str]:
    missing, bad = [], []
    for family, p, _ in AXES:
        chosen = f"list_contains(ff, '{family}')"
        missing.append(f"({chosen} AND ({p}_min IS NULL OR {p}_max IS NULL OR {p}_num IS NULL))")
        bad.append(f"({chosen} AND {p}_num IS NOT NULL AND ({p}_num < 1 OR {p}_num <> floor({p}_num)))")
    return " OR ".join(missing), " OR ".join(bad)


def _validation_sql() -> str:
    from tessella.operators.corpus import CORPUS_FILES_SQL

    missing, bad = _sql_axis_checks()
    return f"""
WITH files AS ({CORPUS_FILES_SQL}),
classes AS (SELECT corpus, count(DISTINCT class_name) AS n FROM files GROUP BY corpus),
r AS (
    SELECT s.*, c.n AS n_classes,
        list_distinct({_sql_names('featurizer_names')}) AS bb,
        list_distinct({_sql_names('classifier_names')}) AS ff
    FROM search_runs s LEFT JOIN classes c ON s.corpus = c.corpus
),
checks AS (
    SELECT run_id, list_filter([
        CASE WHEN len(bb) = 0 THEN 'no_backbone' END,
        CASE WHEN len(ff) = 0 THEN 'no_family' END,
        CASE WHEN len(list_filter(bb, lambda x: x NOT IN ({_sql_in(KNOWN_BACKBONES)}))) > 0 THEN 'unknown_backbone' END,
        CASE WHEN len(list_filter(bb, lambda x: x IN ({_sql_in(PRETRAINED_BACKBONES)}))) > 0 THEN 'no_weights' END,
        CASE WHEN len(list_filter(ff, lambda x: x NOT IN ({_sql_in(FAMILIES)}))) > 0 THEN 'unknown_family' END,
        CASE WHEN {missing} THEN 'missing_axis' END,
        CASE WHEN {bad} THEN 'bad_num' END,
        CASE WHEN images_num IS NULL OR images_num < 0 THEN 'negative_cap' END,
        CASE WHEN NOT (coalesce(train_ratio > 0, false) AND coalesce(test_ratio > 0, false)) THEN 'bad_weights' END,
        CASE WHEN NOT coalesce(fold_num >= 2, false) THEN 'bad_folds' END,
        CASE WHEN NOT coalesce(n_classes = 2, false) THEN 'not_two_classes' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM r
)
SELECT run_id, len(reasons) = 0 AS accepted, list_sort(reasons) AS reasons FROM checks
"""


RUN_VALIDATION_SQL = _validation_sql()


def _axis_values_sql(p: str, integer: bool) -> str:
    raw = (
        f"CASE WHEN {p}_num = 1 THEN [{p}_min] ELSE list_transform(range(CAST({p}_num AS INTEGER)), "
        f"lambda i: CASE WHEN i = {p}_num - 1 THEN {p}_max ELSE {p}_min + i * (({p}_max - {p}_min) / ({p}_num - 1)) END) END"
    )
    if not integer:
        return raw
    rounded = f"list_distinct(list_transform({raw}, lambda v: CAST(floor(v + 0.5) AS DOUBLE)))"
    return f"CASE WHEN {p}_min <= {p}_max THEN list_sort({rounded}, 'ASC') ELSE list_sort({rounded}, 'DESC') END"


AXIS_VALUES_SQL = f"""
WITH v AS ({RUN_VALIDATION_SQL}),
acc AS (
    SELECT s.*, list_distinct({_sql_names('classifier_names')}) AS ff
    FROM search_runs s JOIN v USING (run_id) WHERE v.accepted
)
""" + "\nUNION ALL\n".join(
    f"SELECT run_id, '{p}' AS axis, {p}_min AS min, {p}_max AS max, {p}_num AS num, "
    f"{_axis_values_sql(p, integer)} AS grid_values FROM acc WHERE list_contains(ff, '{family}')"
    for family, p, integer in AXES
)


def _first_positions(col: str, name: str) -> str:
    return f"""SELECT run_id, {name}, min(i) AS pos FROM (
        SELECT run_id, unnest(l) AS {name}, generate_subscripts(l, 1) AS i
        FROM (SELECT run_id, {_sql_names(col)} AS l FROM acc)
    ) GROUP BY run_id, {name}"""


def _grid_sql() -> str:
    branches = []
    for family, axes in FAMILY_AXES.items():
        cols = {"max_iter": "NULL", "reg_param": "NULL", "elastic_net_param": "NULL", "num_trees": "NULL"}
        joins, order = [], []
        for k, (p, param, integer) in enumerate(axes):
            joins.append(
                f"CROSS JOIN LATERAL (SELECT unnest(g) AS a{k}, generate_subscripts(g, 1) AS p{k} "
                f"FROM (SELECT {_axis_values_sql(p, integer)} AS g)) ax{k}"
            )
            cols[param] = f"a{k}"
            order.append(f"p{k}")
        pos = ", ".join(order + ["0"] * (3 - len(order)))
        branches.append(
            f"SELECT acc.run_id, fam.pos AS fi, bb.pos AS bi, '{family}' AS family, bb.backbone, "
            f"CAST({cols['max_iter']} AS INTEGER) AS max_iter, CAST({cols['reg_param']} AS DOUBLE) AS reg_param, "
            f"CAST({cols['elastic_net_param']} AS DOUBLE) AS elastic_net_param, "
            f"CAST({cols['num_trees']} AS INTEGER) AS num_trees, {pos.split(', ')[0]} AS o0, "
            f"{pos.split(', ')[1]} AS o1, {pos.split(', ')[2]} AS o2 "
            f"FROM acc JOIN fam ON fam.run_id = acc.run_id AND fam.family = '{family}' "
            f"JOIN bb ON bb.run_id = acc.run_id {' '.join(joins)}"
        )
    return f"""
WITH v AS ({RUN_VALIDATION_SQL}),
acc AS (SELECT s.* FROM search_runs s JOIN v USING (run_id) WHERE v.accepted),
fam AS ({_first_positions('classifier_names', 'family')}),
bb AS ({_first_positions('featurizer_names', 'backbone')}),
c AS ({' UNION ALL '.join(branches)})
SELECT run_id,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY fi, bi, o0, o1, o2) - 1 AS INTEGER) AS candidate_id,
    backbone, family, max_iter, reg_param, elastic_net_param, num_trees
FROM c
"""


PARAM_GRID_SQL = _grid_sql()

CANDIDATE_COUNTS_SQL = f"""
WITH g AS ({PARAM_GRID_SQL}),
v AS ({RUN_VALIDATION_SQL}),
acc AS (
    SELECT s.run_id, s.fold_num,
        len(list_distinct({_sql_names('featurizer_names')})) AS backbones,
        len(list_distinct({_sql_names('classifier_names')})) AS families
    FROM search_runs s JOIN v USING (run_id) WHERE v.accepted
),
n AS (SELECT run_id, count(*) AS candidates FROM g GROUP BY run_id)
SELECT acc.run_id, CAST(backbones AS INTEGER) AS backbones, CAST(families AS INTEGER) AS families,
    CAST(coalesce(candidates, 0) AS BIGINT) AS candidates,
    CAST(fold_num * coalesce(candidates, 0) + 1 AS BIGINT) AS fits
FROM acc LEFT JOIN n USING (run_id)
"""
