"""A layout-independent model for extracting header fields, trained on labelled invoices.

Every number, amount, date and line in the text is a candidate for the field of the matching type. A
logistic regression scores each candidate by its context: adjacent words, the lines above and below,
and its position. The top-scoring candidate is selected if its probability exceeds 0.5. No layout is
hard-coded, so supporting a new one only requires labelled examples.

Features are hashed into a fixed number of buckets, so the model's size does not grow with the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import date_pattern, parse_date
from headrace.operators.evaluation import with_columns_no_pushdown, repartition_if_small
from headrace.plans.inputs import LABELLED_INVOICE_TEXTS
from headrace.plans.invoices.fields import amount
from headrace.session import materialize, resolve_output_folder
from headrace.sources.datasets import create_literal_df
from headrace.sources.tables import open_table, save_table

log = logging.getLogger(__name__)

FIELDS = NUMBER, BALANCE, SENDER, DATE = (
    "invoice_number",
    "balance_due",
    "invoice_from",
    "invoice_date",
)
DATE_FORMATS = (
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MMM-yyyy",
    "dd.MM.yyyy",
)
VALUE_PATTERN = (
    rf"(?<!\w)(?:{'|'.join(map(date_pattern, DATE_FORMATS))})|\$-?[0-9][0-9,.]*|[0-9]+"
)

TRAINING_FOLDS, HELD_OUT_FOLD = (1, 2, 3, 4), 0
NUM_HASH_BUCKETS = 2**16
L2_PENALTY = 1e-5
ITERATIONS = 20

# Line-level features: name -> (text representation, line offset from the candidate).
CONTEXT_LINE_FEATURES = {
    "own_words": ("words", 0),
    "own_outline": ("outline", 0),
    "words_above": ("words", -1),
    "outline_above": ("outline", -1),
    "words_below": ("words", 1),
    "outline_below": ("outline", 1),
    "words_two_below": ("words", 2),
}
FEATURE_COUNT = 4 + len(CONTEXT_LINE_FEATURES)
# The line number feature is capped at this value.
MAX_LINE_POSITION = 20
# Sentinel positions for a line's two sender candidates. Matched values are at positions 1, 3 and so on.
WHOLE_LINE, AFTER_LABEL = -3, -1


def _extract_line_features(texts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per line, with hashed text and word-shape features for it and its neighbouring lines."""
    text = F.replace("parsed_text", F.lit("\r\n"), F.lit("\n"))
    padded_text = F.concat(F.lit("\n"), text, F.lit("\n\n"))
    # For 'Elm Lane 36', "words" (normalized text) is 'elm lane 0' and "outline" (word shape) is 'Xx Xx n'.
    representations = {
        "line": text,
        "words": F.regexp_replace(F.lower(padded_text), "[0-9]+", "0"),
        "outline": F.regexp_replace(F.mask(padded_text), r"([Xxn])\1+", "$1"),
    }
    split_df = with_columns_no_pushdown(
        texts_df,
        **{name: F.split(expr, "\n") for name, expr in representations.items()},
    )
    context_cols = [
        F.slice(source_col, 2 + offset, F.size("line")).alias(name)
        for name, (source_col, offset) in CONTEXT_LINE_FEATURES.items()
    ]
    lines_df = split_df.select(
        *keep_cols,
        F.posexplode(F.arrays_zip("line", *context_cols)).alias("line_no", "lines"),
    )
    hashes = {name: F.hash(f"lines.{name}") for name in CONTEXT_LINE_FEATURES}
    return with_columns_no_pushdown(lines_df, **hashes).select(
        *keep_cols, "line_no", "lines.line", *hashes
    )


def _candidates(texts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per candidate, with its ``field``, string ``value`` and hashed ``features``."""
    # Odd-indexed segments are matched values; even-indexed segments are the text between them.
    segments = F.split(F.regexp_replace("line", VALUE_PATTERN, "\n$0\n"), "\n")
    lines_df = with_columns_no_pushdown(
        _extract_line_features(texts_df, *keep_cols),
        pieces=segments,
        label=F.substring_index("line", ": ", 1),
    )
    positions = F.sequence(F.lit(WHOLE_LINE), F.size("pieces") - 2, F.lit(2))
    position, value = F.col("place"), F.col("value")

    def select_by_position(
        whole_line: Column, after_label: Column, segment_index: Column
    ) -> Column:
        sender = F.when(position == WHOLE_LINE, whole_line).when(
            position == AFTER_LABEL, after_label
        )
        return sender.otherwise(F.get("pieces", segment_index))

    text = select_by_position(
        F.col("line"), F.substr("line", F.length("label") + 3), position
    )
    left_context = select_by_position(
        F.col("line").contains(": ").cast("string"), F.col("label"), position - 1
    )
    right_context = select_by_position(F.lit(""), F.lit(""), position + 1)
    field = (
        F.when(position < 0, SENDER)
        .when(value.startswith("$"), BALANCE)
        .when(value.rlike("[^0-9]"), DATE)
    )
    candidates_df = with_columns_no_pushdown(
        lines_df.withColumn("place", F.explode(positions)), value=text
    )
    # The constant feature acts as a per-field intercept.
    features = [
        F.lit(0),
        F.lower(left_context),
        F.lower(right_context),
        F.least("line_no", F.lit(MAX_LINE_POSITION)),
        *CONTEXT_LINE_FEATURES,
    ]
    hashes = [F.hash("field", F.lit(i), feature) for i, feature in enumerate(features)]
    candidates_df = candidates_df.where(value != "").withColumn(
        "field", field.otherwise(NUMBER)
    )
    return candidates_df.select(
        *keep_cols, "line_no", "field", "value", F.array(*hashes).alias("features")
    )


def _parse(field: str, value_col: str) -> Column:
    """Parse the string column ``value_col`` into the data type of ``field``."""
    if field == NUMBER:
        return F.col(value_col).try_cast("bigint")
    if field == BALANCE:
        return F.expr(amount(f"trim(TRAILING '.' FROM {value_col})"))
    return (
        parse_date(F.col(value_col), *DATE_FORMATS)
        if field == DATE
        else F.col(value_col)
    )


@dataclass(frozen=True)
class FieldModel:
    """A saved model: one row whose ``weights`` array holds each hash bucket's contribution to the log odds."""

    table: DataFrame

    @classmethod
    def train(cls, labelled_df: DataFrame, path: str) -> FieldModel:
        """Train on ``parsed_text`` and a ``labels`` struct of the four fields, and save the model to ``path``."""
        field, labels = F.col("field"), F.col("labels")
        matches_label = F.coalesce(
            *[
                F.when(field == name, _parse(name, "value") == labels[name])
                for name in FIELDS
            ]
        )
        examples_df = (
            _candidates(labelled_df, "labels")
            .groupBy("features", matches_label.eqNullSafe(True).alias("right"))
            .count()
        )
        # Add a prior that favours the negative class. It also keeps the model defined when there are no examples.
        prior_df = create_literal_df(
            labelled_df.sparkSession,
            [([], True, 1), ([], False, 2)],
            examples_df.schema.toDDL(),
        )
        examples_df = materialize(examples_df.unionByName(prior_df), "field-examples")
        estimator = LogisticRegression(
            featuresCol="slots",
            weightCol="count",
            regParam=L2_PENALTY,
            standardization=False,
            maxIter=ITERATIONS,
        )
        vectors_df = HashingTF(
            numFeatures=NUM_HASH_BUCKETS, inputCol="features", outputCol="slots"
        ).transform(examples_df)
        model = estimator.fit(
            vectors_df.withColumn("label", F.col("right").cast("double"))
        )
        # Every candidate has the same number of features, so the intercept can be folded into the weights.
        weights = model.coefficients.toArray() + model.intercept / FEATURE_COUNT
        return cls(
            save_table(
                labelled_df.sparkSession.createDataFrame(
                    pa.table({"weights": [weights]})
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FieldModel:
        """Load a saved model from ``path``."""
        return cls(open_table(spark, path))

    def predict(self, texts_df: DataFrame, key_col: str) -> DataFrame:
        """Predict the four header fields for each unique ``key_col`` value, using only ``parsed_text``."""
        # HashingTF and Spark SQL use the same hash function, so scoring does not need feature vectors.
        buckets = [
            F.pmod(F.hash(F.col("features")[i]), F.lit(NUM_HASH_BUCKETS))
            for i in range(FEATURE_COUNT)
        ]
        log_odds = sum(F.get(self.table.scalar(), bucket) for bucket in buckets)
        scored_df = _candidates(texts_df, key_col).withColumn("log_odds", log_odds)
        ranked_df = with_columns_no_pushdown(
            scored_df, ranked=F.struct("log_odds", -F.col("line_no"), "value")
        )
        positive_df = ranked_df.where(F.col("ranked.log_odds") > 0).select(
            key_col, "field", "ranked"
        )
        best_value_cols = [
            F.max(F.when(F.col("field") == name, F.col("ranked")))["value"].alias(name)
            for name in FIELDS
        ]
        predictions_df = (
            positive_df.unionByName(texts_df.select(key_col), allowMissingColumns=True)
            .groupBy(key_col)
            .agg(*best_value_cols)
        )
        return predictions_df.select(
            key_col, *[_parse(name, name).alias(name) for name in FIELDS]
        )


def compute_field_accuracy(
    predictions_df: DataFrame, labelled_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row with the number of invoices evaluated and the exact-match accuracy of each field."""
    accuracy_cols = [
        F.avg(F.col(name).eqNullSafe(F.col("labels")[name]).cast("int")).alias(name)
        for name in FIELDS
    ]
    return predictions_df.join(labelled_df.select(key_col, "labels"), key_col).agg(
        F.count("*").alias("invoices"), *accuracy_cols
    )


def invoice_field_model(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Fit on the training folds, predict header fields for all invoices, and log the held-out accuracy."""
    store = resolve_output_folder(spark, store)
    texts_df = repartition_if_small(
        LABELLED_INVOICE_TEXTS.read(spark, data_dir)
    ).withColumnRenamed("reviewed", "labels")
    fold = F.col("labels.fold")
    model = FieldModel.train(
        texts_df.where(fold.isin(*TRAINING_FOLDS)), f"{store}/field_model"
    )
    predictions_df = save_table(
        model.predict(texts_df.drop("labels"), "text_id"), f"{store}/predicted_fields"
    )
    accuracy_df = compute_field_accuracy(
        predictions_df, texts_df.where(fold == HELD_OUT_FOLD), "text_id"
    )
    log.info("Held-out accuracy of the field model: %s", accuracy_df.first().asDict())
    return predictions_df
