"""Predict a category from text with multinomial naive Bayes, trained in Spark.

Features are the lower-cased words of the text plus the character trigrams
of each word, so ``Nanobrewery`` shares evidence with ``nano``. Training is a
count of (label, feature) pairs; scoring joins a document's features with
those counts and adds log probabilities per label. The model is a table, not
a driver-side object, so it scales with the vocabulary. Only the label set
(a handful of categories) is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def features(text: str | Column, trigrams: bool = True) -> Column:
    """Lower-cased words, the last word and last two words as features of their
    own (a listing's suffix names its kind), and optionally the
    boundary-marked character trigrams of each word."""
    c = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    n = F.size(words)
    tail = F.array(
        F.when(n >= 1, F.concat(F.lit("last:"), F.element_at(words, -1))),
        F.when(n >= 2, F.concat(F.lit("last2:"), F.element_at(words, -2), F.lit(" "), F.element_at(words, -1))),
    )
    out = F.concat(words, F.filter(tail, lambda t: t.isNotNull()))
    if not trigrams:
        return out
    marked = F.transform(words, lambda w: F.concat(F.lit("^"), w, F.lit("$")))
    grams = F.flatten(
        F.transform(
            marked,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))),
                lambda i: F.concat(F.lit("#"), F.substring(w, i, 3)),
            ),
        )
    )
    return F.concat(out, grams)


def train(labelled: DataFrame, text: str, label: str, alpha: float = 1.0, trigrams: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(feature_weights, label_terms)`` of a naive Bayes model.

    ``feature_weights``: ``feature, label, w`` with ``w = log(count + alpha)``.
    ``label_terms``: per label the log prior and ``log(total + alpha * V)``.
    """
    docs = labelled.select(F.col(label).alias("label"), features(text, trigrams).alias("f"))
    pairs = docs.select("label", F.explode("f").alias("feature"))
    # Features are extracted once; vocabulary, totals and weights reuse the counts.
    counts = pairs.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    vocab = counts.select("feature").distinct().count()
    totals = counts.groupBy("label").agg(F.sum("c").alias("total"))
    priors = labelled.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("docs"))
    n_docs = labelled.count()
    terms = priors.join(totals, "label").select(
        "label",
        F.log(F.col("docs") / F.lit(float(n_docs))).alias("log_prior"),
        F.log(F.col("total") + F.lit(alpha * vocab)).alias("log_norm"),
    )
    weights = counts.select("feature", "label", F.log(F.col("c") + F.lit(alpha)).alias("w"))
    # The model is scored against several inputs; store it once.
    return weights.checkpoint(), terms.checkpoint()


def predict(
    docs: DataFrame,
    doc_key: str,
    text: str,
    model: tuple[DataFrame, DataFrame],
    labels: list[str],
    trigrams: bool = False,
) -> DataFrame:
    """``doc_key`` and ``predicted``: the label of highest posterior per document.

    Score = log prior - n_features * log_norm + sum of ``w`` over the
    document's features seen with that label (unseen features add
    ``log(alpha)``, zero for ``alpha = 1``).
    """
    weights, terms = model
    feats = docs.select(doc_key, features(text, trigrams).alias("f")).checkpoint()
    sizes = feats.select(doc_key, F.size("f").alias("n_f"))
    seen = (
        feats.select(doc_key, F.explode("f").alias("feature"))
        .join(weights, "feature")
        .groupBy(doc_key, "label")
        .agg(F.sum("w").alias("seen"))
    )
    label_rows = F.array(*[F.lit(v) for v in labels])
    per_label = sizes.select(doc_key, "n_f", F.explode(label_rows).alias("label"))
    # ``terms`` has one row per class label, a fixed handful.
    scored = (
        per_label.join(F.broadcast(terms), "label")
        .join(seen, [doc_key, "label"], "left")
        .withColumn("score", F.col("log_prior") - F.col("n_f") * F.col("log_norm") + F.coalesce("seen", F.lit(0.0)))
    )
    return scored.groupBy(doc_key).agg(F.max_by("label", F.struct("score", "label")).alias("predicted"))
