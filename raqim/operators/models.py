"""Detectors: label indexing, fitting logistic regression, random forest and
linear SVM on TF-IDF features, scoring, and saving fitted models.

A fitted detector is one ``PipelineModel``: tokenizer, hashing, IDF, the
classifier and an ``IndexToString`` that names the predicted class, so a saved
model scores unlabelled text with no refit.  Label indexing happens only while
fitting, so scoring never needs a label column.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.util import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raqim.operators.vectorize import NUM_FEATURES, hashing_tf, tokenizer
from raqim.sources.outputs import remember, written_this_run

DETECTORS = ("logistic", "forest", "svm")
SEED = 42

# Labelled rows a fit uses at most; of more, a fixed share is drawn by hash.
MAX_FIT_ROWS = 1_000_000
# Partitions of the feature table.  A forest draws its samples in each, so they
# are the same whatever cluster it is fitted on.
FIT_PARTITIONS = 16
# Rows of one partition at most.  A forest keeps every feature of a row as a number, 40 KB
# for 10,000, so larger training sets get more partitions.
MAX_PARTITION_ROWS = 10_000
# Gradient-based fits run one distributed pass per optimiser step, so their
# tasks should be large enough to outweigh per-task overhead.
LINEAR_ROWS_PER_TASK = 50_000
LINEAR = ("logistic", "svm")


def label_index(train: DataFrame) -> DataFrame:
    """``label, records, label_index``: labels numbered 0, 1, ... by falling
    frequency, ties in code-point order (the order ``StringIndexer`` uses)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("records"))
    # One row per distinct label: the unpartitioned window sorts a handful of rows.
    order = Window.orderBy(F.col("records").desc(), F.col("label").asc())
    return counts.select("label", "records", (F.row_number().over(order) - 1).cast("double").alias("label_index"))


def fit_label_indexer(train: DataFrame) -> StringIndexerModel:
    return StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(train)


def classifier(kind: str, seed: int = SEED):
    """An unfitted classifier reading ``features`` and ``label_index``.

    logistic: no regularisation, 100 iterations, threshold 0.5.
    forest:   50 trees of depth 5, 32 bins, Gini, square-root feature subsets.
    svm:      binary linear SVM, no regularisation, 100 iterations, margin 0.
    """
    common = {"featuresCol": "features", "labelCol": "label_index"}
    if kind == "logistic":
        return LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, threshold=0.5, **common)
    if kind == "forest":
        return RandomForestClassifier(
            numTrees=50, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="auto",
            bootstrap=True, subsamplingRate=1.0, seed=seed, **common,
        )
    if kind == "svm":
        return LinearSVC(maxIter=100, regParam=0.0, fitIntercept=True, threshold=0.0, **common)
    raise ValueError(f"unknown detector {kind!r}; expected one of {DETECTORS}")


def fitting_rows(train: DataFrame, max_rows: int = MAX_FIT_ROWS, partitions: int = FIT_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``train`` (with ``label`` and ``text``) that a classifier is
    fitted on, and those that corpus statistics such as the IDF come from.

    Every optimiser step passes over all training rows.  Of more than
    ``max_rows`` about that many are therefore used, drawn by a hash of the whole
    row.  The same hash places and orders the rows in ``partitions``
    partitions, or more if these would exceed ``MAX_PARTITION_ROWS``, so equal rows
    give equal models however they arrive.

    Statistics take one pass and always cover all rows: the second table is
    ``train`` if the first is a part of it, and else the first itself."""
    chosen = train.withColumn("row_key", F.xxhash64(*train.columns))
    available = train.count()
    if available > max_rows:
        chosen = chosen.filter(F.pmod("row_key", F.lit(1_000_000)) < int(1_000_000 * max_rows / available))
    partitions = max(partitions, -(-min(available, max_rows) // MAX_PARTITION_ROWS))
    chosen = chosen.repartition(partitions, "row_key").sortWithinPartitions("row_key", "text")
    return chosen, train if available > max_rows else chosen


def fit_detectors(
    train: DataFrame,
    kinds: Sequence[str] = DETECTORS,
    num_features: int = NUM_FEATURES,
    seed: int = SEED,
    max_rows: int = MAX_FIT_ROWS,
    partitions: int = FIT_PARTITIONS,
) -> dict[str, PipelineModel]:
    """Fit the label index and TF-IDF on ``train`` once, then each detector on
    one persisted feature table; return one full pipeline per detector.

    The text is tokenised and hashed in a single pass into a persisted table
    of sparse term counts; the label index, the IDF and the features all come
    from that table, so no later step reads the text again.  Only if the
    classifiers use a part of the rows do the labels and the IDF take a pass
    over all.

    See ``fitting_rows`` for ``max_rows`` and ``partitions``."""
    spark = train.sparkSession
    term_stages = [tokenizer(), hashing_tf(num_features)]
    chosen, every = fitting_rows(train, max_rows, partitions)
    terms = PipelineModel(stages=term_stages)
    counts = terms.transform(chosen).select("label", "tf")
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    features = None
    try:
        indexer = fit_label_indexer(counts if every is chosen else every)
        if len(indexer.labels) < 2:
            raise ValueError("training rows hold fewer than two labels; a detector needs both classes")
        idf_model = IDF(inputCol="tf", outputCol="features").fit(counts if every is chosen else terms.transform(every).select("tf"))
        features = idf_model.transform(indexer.transform(counts)).select("features", "label_index")
        features = features.persist(StorageLevel.MEMORY_AND_DISK)
        rows = features.count()
        counts.unpersist()
        narrow = features.coalesce(max(1, min(partitions, -(-rows // LINEAR_ROWS_PER_TASK))))

        def fit_one(kind: str):
            return classifier(kind, seed).fit(narrow if kind in LINEAR else features)

        # Each fit is a chain of small distributed jobs; fitting the detectors
        # from concurrent threads lets their jobs share the cluster.
        with ThreadPoolExecutor(max_workers=max(1, len(kinds))) as pool:
            fitted = dict(zip(kinds, pool.map(inheritable_thread_target(spark)(fit_one), kinds)))
        models = {}
        for kind in kinds:
            naming = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
            models[kind] = PipelineModel(stages=[*term_stages, idf_model, fitted[kind], naming])
        return models
    finally:
        counts.unpersist()
        if features is not None:
            features.unpersist()


def fit_detector(train: DataFrame, kind: str = "svm", num_features: int = NUM_FEATURES, seed: int = SEED) -> PipelineModel:
    """Fit one detector (see ``classifier``) with its label index and features."""
    return fit_detectors(train, [kind], num_features, seed)[kind]


def class_labels(model: PipelineModel) -> list[str]:
    """The labels of class indices 0, 1, ... of a fitted detector."""
    return list(model.stages[-1].getLabels())


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("doc_id", "label")) -> DataFrame:
    """Score ``df``: ``keep`` columns plus ``prediction`` (class index),
    ``predicted_label`` and ``score``, the raw score toward class 1."""
    scored = model.transform(df)
    raw = F.unwrap_udt(F.col("rawPrediction"))["values"]
    return scored.select(*keep, "prediction", "predicted_label", raw.getItem(1).alias("score"))


def score_toward(model: PipelineModel, label: str) -> Column:
    """The ``score`` of rows that ``predict`` returns, turned toward ``label``."""
    return F.col("score") if class_labels(model)[1] == label else -F.col("score")


def predict_many(models: dict[str, PipelineModel], df: DataFrame, keep: Sequence[str] = ("doc_id", "label")) -> DataFrame:
    """Score ``df`` with several detectors sharing one feature pipeline in a
    single pass: features are computed once and every classifier adds its own
    ``<name>_prediction``, ``<name>_predicted_label`` and ``<name>_score``."""
    first = next(iter(models.values()))
    n_features = len(first.stages) - 2
    out = PipelineModel(stages=first.stages[:n_features]).transform(df)
    for name, model in models.items():
        clf = model.stages[n_features].copy()
        clf.setPredictionCol(f"_{name}_prediction").setRawPredictionCol(f"_{name}_raw")
        if hasattr(clf, "setProbabilityCol"):
            clf.setProbabilityCol(f"_{name}_probability")
        out = clf.transform(out)
        labels = class_labels(model)
        out = IndexToString(inputCol=f"_{name}_prediction", outputCol=f"_{name}_predicted_label", labels=labels).transform(out)
    cols = [F.col(c) for c in keep]
    for name in models:
        cols += [
            F.col(f"_{name}_prediction").alias(f"{name}_prediction"),
            F.col(f"_{name}_predicted_label").alias(f"{name}_predicted_label"),
            F.unwrap_udt(F.col(f"_{name}_raw"))["values"].getItem(1).alias(f"{name}_score"),
        ]
    return out.select(*cols)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted detector at ``path``.  A second save in the same run
    replaces the first; a folder this run did not write is never removed."""
    writer = model.write()
    if written_this_run(path):
        writer = writer.overwrite()
    writer.save(path)
    remember(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
