"""Linear and logistic regression models on DataFrames.

A model is fitted with MLlib on a one-hot encoded feature vector and then kept
as plain data: an intercept, one weight per numeric feature and one weight per
(feature, category value) seen in training, the fill value of each numeric
feature, the two classes of a classifier and, optionally, metrics measured at
fit time.  Scoring turns those weights back into a column expression
(intercept plus weighted terms, a map lookup per category feature), so
prediction runs inside whole-stage code generation, keeps every input column,
and lets filters and column pruning pass through it.

Spark finds a key in a literal map by scanning the map, so a lookup costs as
much per row as the map holds.  A category feature with more than
``MAP_LOOKUP_MAX`` values is therefore scored (and encoded for fitting)
through a left join with its value table instead: broadcast while the table's
estimated size is under ``BROADCAST_MAX_BYTES``, a shuffle join on the
category value beyond that.  ``prepare`` adds those joined columns; ``predict``
calls it itself.

Decisions that hold for every model:

* Features bind by name, case-insensitively; their order in the input does not
  matter and extra columns pass through scoring untouched.
* Text and boolean features are categories; every other type is numeric.
* A NULL category is a value of its own; a value unseen in training adds 0.
* A NULL numeric feature takes the training mean (0 if the column was all NULL).
* Rows with a NULL label are left out of fitting and evaluation.
* A classifier has exactly two classes; the greater one is positive, and a row
  is predicted positive when its probability exceeds 0.5.
* A small L2 penalty keeps collinear or constant features solvable (a constant
  feature gets weight 0) and keeps a category with only one outcome from
  driving its weight, and the solver's iteration count, without bound:
  1e-6 for linear models, 1e-3 for classifiers, on standardized features.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.common import _py2java
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGISTIC = "logistic"
LINEAR = "linear"
NUMERIC = "numeric"
CATEGORY = "category"

# MLlib returns a model's coefficients as one dense vector on the driver, and
# the model is held there as plain data; above this many category values in
# one model a feature must be hashed first.
MAX_VOCABULARY = 1_000_000
# Category features with more values than this look them up through a join.
MAP_LOOKUP_MAX = 128
# A value table up to this estimated size is broadcast to every task.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# MLlib's normal-equation solver handles at most this many columns.
MAX_NORMAL_WIDTH = 4096
LINEAR_REG = 1e-6
LOGISTIC_REG = 1e-3
# A classifier that needs more solver steps than this is an error.
MAX_STEPS = 500


class ModelError(ValueError):
    """Raised for an invalid model definition or input."""


@dataclass(frozen=True)
class Feature:
    name: str
    kind: str  # NUMERIC or CATEGORY


@dataclass
class Model:
    """A fitted linear or logistic regression, held as plain data."""

    name: str
    model_type: str
    label: str
    label_type: str
    features: list[Feature]
    intercept: float
    numeric_weights: dict[str, float]
    category_weights: dict[str, list[tuple[str | None, float]]]
    fills: dict[str, float]
    classes: list | None = None
    metrics: dict | None = None
    params: dict = field(default_factory=dict)
    # names the joined weight columns of this object's wide features
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    # -- introspection ---------------------------------------------------
    @property
    def positive(self):
        return None if self.classes is None else self.classes[1]

    @property
    def negative(self):
        return None if self.classes is None else self.classes[0]

    def weight_rows(self) -> list[tuple[str, str | None, float]]:
        rows: list[tuple[str, str | None, float]] = []
        for f in self.features:
            if f.kind == NUMERIC:
                rows.append((f.name, None, float(self.numeric_weights[f.name])))
            else:
                rows.extend((f.name, v, float(w)) for v, w in self.category_weights[f.name])
        rows.append(("intercept", None, float(self.intercept)))
        return rows

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name,
            "model_type": self.model_type,
            "label": self.label,
            "label_type": self.label_type,
            "features": [[f.name, f.kind] for f in self.features],
            "fills": self.fills,
            "classes": self.classes,
            "metrics": self.metrics,
            "params": self.params,
        })


WEIGHTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("weight", T.DoubleType(), False),
])


def weights(spark: SparkSession, model: Model) -> DataFrame:
    """The model's weights as a DataFrame ``feature, category, weight``.

    One row per numeric feature (category NULL), one per (feature, category
    value) seen in training, and one ``intercept`` row.  Rank inputs by
    influence with ``orderBy(F.abs('weight').desc())``.
    """
    return spark.createDataFrame(model.weight_rows(), WEIGHTS_SCHEMA)


# ---------------------------------------------------------------------------
# feature binding
# ---------------------------------------------------------------------------

def _resolve(df: DataFrame, name: str) -> str:
    """Column of ``df`` named ``name``, ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ModelError(f"missing column {name!r}; input has {df.columns}")
    return matches[0]


def _kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return CATEGORY
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    raise ModelError(f"unsupported feature type {dtype.simpleString()}")


def infer_features(df: DataFrame, label: str, exclude: tuple[str, ...] = ()) -> list[Feature]:
    """All columns but the label (and ``exclude``) as features, kinds by type."""
    skip = {label.lower(), *(e.lower() for e in exclude)}
    return [Feature(f.name, _kind_of(f.dataType)) for f in df.schema.fields if f.name.lower() not in skip]


def _category_value(c: Column) -> Column:
    """Category features compare as text; booleans become 'true' / 'false'."""
    return c.cast("string")


def _label_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.IntegralType):
        return "long"
    if isinstance(dtype, T.NumericType):
        return "double"
    raise ModelError(f"unsupported label type {dtype.simpleString()}")


def _typed_literal(value, label_type: str) -> Column:
    if label_type == "string":
        return F.lit(value).cast("string")
    if label_type == "boolean":
        return F.lit(value).cast("boolean")
    if label_type == "long":
        return F.lit(value).cast("long")
    return F.lit(value).cast("double")


def _from_text(value: str, label_type: str):
    if label_type == "string":
        return value
    if label_type == "boolean":
        return value == "true"
    if label_type == "long":
        return int(value)
    return float(value)


# ---------------------------------------------------------------------------
# scoring
# ---------------------------------------------------------------------------

def is_wide(values: list) -> bool:
    """True for a category vocabulary looked up through a join."""
    return len(values) > MAP_LOOKUP_MAX


def join_values(df: DataFrame, key: Column, pairs: list[tuple[str, float]], out: str) -> DataFrame:
    """``df`` with column ``out``: the number paired with ``key``'s value in
    ``pairs`` (distinct keys), NULL where there is none.  Every row of ``df``
    is kept once.  The table is broadcast only under ``BROADCAST_MAX_BYTES``
    (estimated from the key lengths); otherwise both sides shuffle on the key.
    """
    schema = T.StructType([
        T.StructField(f"{out}__key", T.StringType(), False),
        T.StructField(out, T.DoubleType(), False),
    ])
    table = df.sparkSession.createDataFrame(pairs, schema)
    size = sum(len(k.encode()) + 32 for k, _ in pairs)
    if size <= BROADCAST_MAX_BYTES:
        table = F.broadcast(table)
    probe = f"{out}__probe"
    keyed = df.withColumn(probe, key)
    return keyed.join(table, F.col(probe) == F.col(f"{out}__key"), "left").drop(probe, f"{out}__key")


def _weight_column(model: Model, name: str) -> str:
    return f"__w_{model.token}_{name}"


def prepare(model: Model, df: DataFrame) -> DataFrame:
    """``df`` ready for ``margin``: the weight of each wide category feature
    joined on as a column.  Unchanged for a model without wide features."""
    for f in model.features:
        if f.kind == CATEGORY and is_wide(model.category_weights[f.name]):
            pairs = [(v, float(w)) for v, w in model.category_weights[f.name] if v is not None]
            key = _category_value(F.col(_resolve(df, f.name)))
            df = join_values(df, key, pairs, _weight_column(model, f.name))
    return df


def margin(model: Model, df: DataFrame) -> Column:
    """Linear predictor of ``model`` over ``df``'s columns, as one expression.

    A model with wide category features needs ``df = prepare(model, df)`` first.
    """
    term = F.lit(float(model.intercept))
    for f in model.features:
        col = F.col(_resolve(df, f.name))
        if f.kind == NUMERIC:
            w = float(model.numeric_weights[f.name])
            filled = F.coalesce(col.cast("double"), F.lit(float(model.fills.get(f.name, 0.0))))
            term = term + F.lit(w) * filled
            continue
        weights = model.category_weights[f.name]
        null_weight = next((float(w) for v, w in weights if v is None), 0.0)
        value_col = _category_value(col)
        if is_wide(weights):
            joined = _weight_column(model, f.name)
            if joined not in df.columns:
                raise ModelError(f"feature {f.name!r} of model {model.name!r} has {len(weights)} values; "
                                 "score through prepare(model, df)")
            looked_up = F.coalesce(F.col(joined), F.lit(0.0))
        else:
            pairs = [x for v, w in weights if v is not None for x in (F.lit(v), F.lit(float(w)))]
            looked_up = (
                F.coalesce(F.try_element_at(F.create_map(*pairs), value_col), F.lit(0.0))
                if pairs else F.lit(0.0)
            )
        term = term + F.when(value_col.isNull(), F.lit(null_weight)).otherwise(looked_up)
    return term


def positive_probability(model: Model, df: DataFrame) -> Column:
    """Probability of the positive class, for a logistic model."""
    if model.model_type != LOGISTIC:
        raise ModelError(f"model {model.name!r} is not a classifier")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(model, df)))


def predicted_value(model: Model, df: DataFrame) -> Column:
    """Predicted number (linear) or predicted class in the label's type (logistic)."""
    if model.model_type == LINEAR:
        return margin(model, df)
    p = positive_probability(model, df)
    return F.when(p > 0.5, _typed_literal(model.positive, model.label_type)).otherwise(
        _typed_literal(model.negative, model.label_type)
    )


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Score ``df``: ``predicted_<label>``, for a classifier
    ``predicted_<label>_probs`` (positive class first, as ``label, prob``),
    then every input column unchanged.

    The label may be absent, present or all NULL; it is never read.
    """
    out = f"predicted_{model.label}"
    columns = df.columns
    df = prepare(model, df)
    if model.model_type == LINEAR:
        return df.select(margin(model, df).alias(out), *[F.col(c) for c in columns])
    p = positive_probability(model, df)
    scored = df.withColumn("__p", p)
    pos = _typed_literal(model.positive, model.label_type)
    neg = _typed_literal(model.negative, model.label_type)
    probs = F.array(
        F.struct(pos.alias("label"), F.col("__p").alias("prob")),
        F.struct(neg.alias("label"), (F.lit(1.0) - F.col("__p")).alias("prob")),
    )
    return scored.select(
        F.when(F.col("__p") > 0.5, pos).otherwise(neg).alias(out),
        probs.alias(out + "_probs"),
        *[F.col(c) for c in columns],
    )


# ---------------------------------------------------------------------------
# fitting
# ---------------------------------------------------------------------------

def _encoded(
    df: DataFrame,
    features: list[Feature],
    vocab: dict[str, list[str | None]],
    fills: dict[str, float],
    extra: list[Column],
) -> DataFrame:
    """``df`` with a ``features`` vector: numeric features (filled) first, then
    one indicator per known value of each category feature, in ``vocab`` order."""
    for f in features:
        if f.kind == CATEGORY and is_wide(vocab[f.name]):
            pairs = [(v, float(i)) for i, v in enumerate(vocab[f.name]) if v is not None]
            df = join_values(df, _category_value(F.col(_resolve(df, f.name))), pairs, f"__j_{f.name}")
    idx_cols: list[Column] = []
    numeric_cols: list[Column] = []
    for f in features:
        col = F.col(_resolve(df, f.name))
        if f.kind == NUMERIC:
            numeric_cols.append(
                F.coalesce(col.cast("double"), F.lit(float(fills.get(f.name, 0.0)))).alias(f"__n_{f.name}")
            )
            continue
        values = vocab[f.name]
        n = len(values)
        null_index = next((float(i) for i, v in enumerate(values) if v is None), float(n))
        value_col = _category_value(col)
        if is_wide(values):
            found = F.col(f"__j_{f.name}")
        else:
            pairs = [x for i, v in enumerate(values) if v is not None for x in (F.lit(v), F.lit(float(i)))]
            found = F.try_element_at(F.create_map(*pairs), value_col) if pairs else F.lit(None)
        index = F.when(value_col.isNull(), F.lit(null_index)).otherwise(
            F.coalesce(found.cast("double"), F.lit(float(n)))
        )
        # index n is "unknown"; OneHotEncoder's dropLast turns it into all zeros
        meta = {"ml_attr": {"type": "nominal", "num_vals": n + 1, "name": f"__i_{f.name}"}}
        idx_cols.append(index.alias(f"__i_{f.name}", metadata=meta))
    staged = df.select(*extra, *numeric_cols, *idx_cols)
    cats = [f.name for f in features if f.kind == CATEGORY]
    inputs = [f"__n_{f.name}" for f in features if f.kind == NUMERIC]
    if cats:
        ohe = OneHotEncoder(
            inputCols=[f"__i_{c}" for c in cats], outputCols=[f"__v_{c}" for c in cats], dropLast=True
        ).fit(staged)
        staged = ohe.transform(staged)
        inputs += [f"__v_{c}" for c in cats]
    if not inputs:
        raise ModelError("a model needs at least one feature")
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(staged)
    return assembled.select(*[c for c in assembled.columns if not c.startswith("__")])


def _statistics(
    train: DataFrame, label: str, features: list[Feature], max_vocabulary: int, label_values: bool = True
):
    """Row count, numeric means, category vocabularies and (for a classifier,
    ``label_values``) the label's values in one pass.

    Each row is unpacked into (feature, value, number) entries and grouped on
    (feature, value): category values come out distinct, numeric features
    come out as one (sum, count) each.  The result is checked against
    ``max_vocabulary`` before anything reaches the driver.
    """
    entries = [F.struct(F.lit("\u0000rows").alias("f"), F.lit(None).cast("string").alias("v"),
                        F.lit(1.0).alias("x"))]
    if label_values:
        entries.append(F.struct(F.lit("\u0000label").alias("f"), F.col(label).cast("string").alias("v"),
                                F.lit(None).cast("double").alias("x")))
    for f in features:
        col = F.col(_resolve(train, f.name))
        if f.kind == NUMERIC:
            entries.append(F.struct(F.lit(f.name).alias("f"), F.lit(None).cast("string").alias("v"),
                                    col.cast("double").alias("x")))
        else:
            entries.append(F.struct(F.lit(f.name).alias("f"), _category_value(col).alias("v"),
                                    F.lit(None).cast("double").alias("x")))
    grouped = (
        train.select(F.explode(F.array(*entries)).alias("e"))
        .groupBy(F.col("e.f").alias("f"), F.col("e.v").alias("v"))
        .agg(F.sum("e.x").alias("s"), F.count("e.x").alias("c"))
    )
    numeric_names = {f.name for f in features if f.kind == NUMERIC}
    found = grouped.limit(max_vocabulary + len(numeric_names) + 4).collect()
    if len(found) > max_vocabulary + len(numeric_names) + 3:
        raise ModelError(f"more than {max_vocabulary} category values; hash the feature first")
    vocab: dict[str, list[str | None]] = {f.name: [] for f in features if f.kind == CATEGORY}
    fills = {name: 0.0 for name in numeric_names}
    label_values: list[str] = []
    rows = 0
    for r in found:
        if r["f"] == "\u0000rows":
            rows = int(r["c"])
        elif r["f"] == "\u0000label":
            label_values.append(r["v"])
        elif r["f"] in numeric_names:
            fills[r["f"]] = float(r["s"]) / r["c"] if r["c"] else 0.0
        else:
            vocab[r["f"]].append(r["v"])
    for k in vocab:
        vocab[k].sort(key=lambda v: (v is not None, v or ""))
    return rows, fills, vocab, label_values


def _classes(label_values: list[str], label_type: str) -> list:
    values = [_from_text(v, label_type) for v in label_values if v is not None]
    if len(values) != 2:
        raise ModelError(f"a classifier needs exactly two label values, found {sorted(map(str, values))}")
    return sorted(values)


def _label_column(label: str, model_type: str, label_type: str, classes: list | None) -> Column:
    if model_type == LINEAR:
        return F.col(label).cast("double").alias("label")
    return F.when(F.col(label) == _typed_literal(classes[1], label_type), 1.0).otherwise(0.0).alias("label")


def _unpack(features, vocab, coefficients, intercept):
    numeric_weights: dict[str, float] = {}
    category_weights: dict[str, list[tuple[str | None, float]]] = {}
    pos = 0
    for f in features:
        if f.kind == NUMERIC:
            numeric_weights[f.name] = float(coefficients[pos])
            pos += 1
    for f in features:
        if f.kind == CATEGORY:
            category_weights[f.name] = [(v, float(coefficients[pos + i])) for i, v in enumerate(vocab[f.name])]
            pos += len(vocab[f.name])
    return numeric_weights, category_weights, float(intercept)


def fit(
    df: DataFrame,
    label: str,
    model_type: str,
    name: str,
    features: list[Feature] | None = None,
    exclude: tuple[str, ...] = (),
    reg: float | None = None,
    max_vocabulary: int = MAX_VOCABULARY,
) -> Model:
    """Fit a ``'linear'`` or ``'logistic'`` regression of ``label`` on ``df``.

    Without ``features`` every other column (less ``exclude``) is a feature.
    The encoded rows are persisted only while the solver passes over them.
    """
    if model_type not in (LINEAR, LOGISTIC):
        raise ModelError(f"unknown model type {model_type!r}")
    if reg is None:
        reg = LINEAR_REG if model_type == LINEAR else LOGISTIC_REG
    label = _resolve(df, label)
    if features is None:
        features = infer_features(df, label, exclude)
    for f in features:
        _resolve(df, f.name)
    label_type = _label_type(df.schema[label].dataType)
    needed = [label] + [_resolve(df, f.name) for f in features]
    # only the label and feature columns are kept, once, for the statistics
    # pass and the solver's passes
    train = df.where(F.col(label).isNotNull()).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, fills, vocab, label_values = _statistics(
            train, label, features, max_vocabulary, label_values=model_type == LOGISTIC
        )
        if rows == 0:
            raise ModelError(f"no training rows for model {name!r}")
        classes = _classes(label_values, label_type) if model_type == LOGISTIC else None
        encoded = _encoded(train, features, vocab, fills, [_label_column(label, model_type, label_type, classes)])
        width = sum(1 for f in features if f.kind == NUMERIC) + sum(len(v) for v in vocab.values())
        if model_type == LINEAR:
            solver = "normal" if width <= MAX_NORMAL_WIDTH else "l-bfgs"
            fitted = LinearRegression(solver=solver, regParam=reg, standardization=True, maxIter=1000, tol=1e-9).fit(encoded)
            if solver != "normal" and fitted.summary.totalIterations >= 1000:
                raise ModelError(f"the fit of {name!r} has not converged")
        else:
            fitted = LogisticRegression(
                family="binomial", regParam=reg, standardization=True, maxIter=MAX_STEPS, tol=1e-5
            ).fit(encoded)
            if fitted.summary.totalIterations >= MAX_STEPS:
                raise ModelError(f"the fit of {name!r} has not converged after {MAX_STEPS} steps")
        coefficients, intercept = fitted.coefficients.toArray(), fitted.intercept
    finally:
        train.unpersist()
    numeric_weights, category_weights, b = _unpack(features, vocab, coefficients, intercept)
    return Model(
        name=name, model_type=model_type, label=label, label_type=label_type, features=list(features),
        intercept=b, numeric_weights=numeric_weights, category_weights=category_weights, fills=fills,
        classes=classes, params={"reg": reg, "rows": rows},
    )


def cross_validate(df: DataFrame, label: str, features: list[Feature], penalties: list[float], fold: str, parallel: int = 4) -> dict[float, list[float]]:
    """Exact ROC AUC of a classifier on each fold when fitted on the others, per penalty.

    Column ``fold`` holds each row's fold.  Rows are encoded once for all fits: a
    category value that the other folds lack keeps weight 0, as if unseen.
    Equal rows of a fold are counted and take part once, with their number as weight.
    Folds of one class, or whose removal leaves one class, are left out.
    ``df`` is read twice and should be persisted.
    """
    from tabula.operators.metrics import roc_auc_by_group

    train = df.where(F.col(label).isNotNull()).select(label, fold, *[_resolve(df, f.name) for f in features])
    _, fills, vocab, label_values = _statistics(train, label, features, MAX_VOCABULARY)
    label_type = _label_type(df.schema[label].dataType)
    classes = _classes(label_values, label_type)
    counted = train.groupBy(*train.columns).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    encoded = _encoded(counted, features, vocab, fills, [
        _label_column(label, LOGISTIC, label_type, classes), F.col(fold).alias("fold"), F.col("rows")]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = encoded.groupBy("fold", "label").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") ** 2).alias("squares")).collect()  # two rows a fold
        counts = {(r["fold"], r["label"]) for r in sums}
        folds = sorted({f for f, _ in counts})
        usable = [f for f in folds if all((f, y) in counts and any((g, y) in counts for g in folds if g != f) for y in (0.0, 1.0))]

        def score(task: tuple[float, int]) -> DataFrame:
            penalty, left_out = task
            total, squares = (sum(r[c] for r in sums if r["fold"] != left_out) for c in ("rows", "squares"))
            # MLlib's variance of weighted rows is that of the single rows times one factor, and the penalty is in units of it
            reg = penalty * (total - squares / total) / (total - 1)
            solver = LogisticRegression(family="binomial", regParam=reg, standardization=True, maxIter=MAX_STEPS, tol=1e-5, weightCol="rows")
            fitted = solver.fit(encoded.where(F.col("fold") != left_out))
            scored = fitted.transform(encoded.where(F.col("fold") == left_out))
            return scored.select(F.lit(tasks.index(task)).alias("task"), "label", vector_to_array("rawPrediction")[1].alias("score"), "rows")

        tasks = [(p, f) for p in penalties for f in usable]
        with ThreadPoolExecutor(parallel) as pool:
            scored = list(pool.map(score, tasks))
        found = roc_auc_by_group(reduce(DataFrame.unionAll, scored), "task", "label", "score", "rows") if scored else {}
    finally:
        encoded.unpersist()
    return {p: [found[k] for k, (q, _) in enumerate(tasks) if q == p] for p in penalties}


def warm_start(
    model: Model,
    df: DataFrame,
    features: list[Feature] | None = None,
    reg: float | None = None,
) -> Model:
    """Continue fitting a stored classifier on new rows, starting from its weights.

    The features (names and kinds) must equal the stored ones.  Solver,
    encoding and penalty are those of :func:`fit`, so continuing on the rows a
    model was fitted on leaves it where it is.  Category values new in these
    rows start from weight 0; values without a row here keep their weight.
    Rows of one class alone have no finite optimum and move no weight.  It is
    an error if the solver stops before it has converged.
    """
    if model.model_type != LOGISTIC:
        raise ModelError("warm start is defined for classifiers")
    label = _resolve(df, model.label)
    given = features if features is not None else infer_features(df, label)
    stored = [(f.name.lower(), f.kind) for f in model.features]
    if sorted((f.name.lower(), f.kind) for f in given) != sorted(stored):
        raise ModelError(f"warm start needs the stored features {stored}, got {[(f.name, f.kind) for f in given]}")
    for f in model.features:
        actual = _kind_of(df.schema[_resolve(df, f.name)].dataType)
        if actual != f.kind:
            raise ModelError(f"feature {f.name!r} changed from {f.kind} to {actual}")
    label_type = _label_type(df.schema[label].dataType)
    if label_type != model.label_type:
        raise ModelError(f"label type changed from {model.label_type} to {label_type}")
    needed = [label] + [_resolve(df, f.name) for f in model.features]
    train = df.where(F.col(label).isNotNull()).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, _, here, labels = _statistics(train, label, model.features, MAX_VOCABULARY, label_values=True)
        if rows == 0:
            raise ModelError("no rows to continue fitting on")
        known = {f: dict(weights) for f, weights in model.category_weights.items()}
        start = [model.numeric_weights[f.name] for f in model.features if f.kind == NUMERIC]
        start += [known[f.name].get(v, 0.0) for f in model.features if f.kind == CATEGORY for v in here[f.name]]
        encoded = _encoded(train, model.features, here, model.fills,
                           [_label_column(label, LOGISTIC, label_type, model.classes)])
        coefficients, intercept = start, model.intercept
        if len(set(labels)) > 1:
            fitted = _continued(encoded, start, intercept, model.params.get("reg", LOGISTIC_REG) if reg is None else reg)
            coefficients, intercept = fitted.coefficients.toArray(), fitted.intercept
        numeric_weights, moved, intercept = _unpack(model.features, here, coefficients, intercept)
    finally:
        train.unpersist()
    category_weights = {}
    for f, weights in moved.items():
        merged = {**known[f], **dict(weights)}
        category_weights[f] = list(merged.items())
    return Model(**{
        **{k: v for k, v in model.__dict__.items() if k != "token"}, "intercept": intercept, "numeric_weights": numeric_weights, "category_weights": category_weights,
        "metrics": None, "params": {**model.params, "warm_start_rows": rows}})


def _continued(encoded: DataFrame, coefficients: list[float], intercept: float, reg: float, max_iter: int = MAX_STEPS):
    """A logistic fit that starts from given weights.

    MLlib has the starting point on the estimator's JVM side only.
    """
    jvm = encoded.sparkSession.sparkContext._jvm
    solver = LogisticRegression(family="binomial", regParam=reg, standardization=True, maxIter=max_iter, tol=1e-5)
    start = jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "start", _py2java(encoded.sparkSession.sparkContext, Vectors.dense(coefficients)), float(intercept))
    solver._java_obj.setInitialModel(start)
    fitted = solver.fit(encoded)
    if fitted.summary.totalIterations >= max_iter:
        raise ModelError(f"the fit has not converged after {max_iter} steps")
    return fitted


# ---------------------------------------------------------------------------
# storage
# ---------------------------------------------------------------------------

def save_model(store, model: Model) -> None:
    """Store ``model`` under its name in ``store``'s namespace, replacing any earlier one."""
    spark = store.spark
    model_id = uuid.uuid4().hex
    meta = model.to_json()
    rows = [(model.name, model_id, f, c, w, meta) for f, c, w in model.weight_rows()]
    schema = "model string, model_id string, feature string, category string, weight double, meta string"
    store.write_model_rows(model.name, spark.createDataFrame(rows, schema).coalesce(1))


def load_model(store, name: str) -> Model:
    """Reload the model stored under ``name``."""
    if not store.has_model(name):
        raise ModelError(f"no model named {name!r} in {store.namespace}")
    rows = store.model_rows(name).select("model_id", "feature", "category", "weight", "meta").collect()
    meta = json.loads(rows[0]["meta"])
    features = [Feature(n, k) for n, k in meta["features"]]
    by_feature: dict[str, dict] = {}
    intercept = 0.0
    for r in rows:
        if r["feature"] == "intercept" and r["category"] is None:
            intercept = r["weight"]
        else:
            by_feature.setdefault(r["feature"], {})[r["category"]] = r["weight"]
    numeric_weights = {f.name: by_feature[f.name][None] for f in features if f.kind == NUMERIC}
    category_weights = {
        f.name: sorted(by_feature.get(f.name, {}).items(), key=lambda kv: (kv[0] is not None, kv[0] or ""))
        for f in features if f.kind == CATEGORY
    }
    return Model(
        name=meta["name"], model_type=meta["model_type"], label=meta["label"], label_type=meta["label_type"],
        features=features, intercept=intercept, numeric_weights=numeric_weights,
        category_weights=category_weights, fills=meta["fills"], classes=meta["classes"],
        metrics=meta["metrics"], params=meta.get("params", {}),
    )


def stored_versions(store, name: str) -> int:
    """Number of stored versions under ``name`` (1 after any number of replacements)."""
    return store.model_rows(name).select("model_id").distinct().count()
