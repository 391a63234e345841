"""A hate speech classifier trained on hand-labelled comments.

A comment is scored by summing the log-likelihood ratios of its distinct words, as in naive
Bayes. Most words are uninformative, and their sampling noise would dominate the few predictive
ones. Each ratio is therefore shrunk, reaching zero at or below a chi-squared cutoff.

Duplicated comments inflate significance, so no fixed cutoff suits every dataset. The cutoff and the
decision threshold are tuned by cross-validation on the training rows. Folds are grouped by
day, so a burst of duplicates does not leak between training and validation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.text import tokenize
from snowtrawl.functions.time import sql_timestamp
from snowtrawl.operators.comments import HATE_SPEECH, NEUTRAL, latest_comments
from snowtrawl.plans.skew import skew_join
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table

# Decimal weights make the score independent of summation order.
WEIGHTS_TABLE = Table("hate_speech_model", {"word": "string", "weight": "decimal(8,5)"})
SETTINGS = "hate_speech_settings"

# The smallest chi-squared cutoff corresponds to two standard deviations under the null hypothesis.
CUTOFFS = tuple(4**power for power in range(1, 8))
NR_FOLDS = 4
# Pseudocount added to each word's document frequency, split in proportion to class size.
SMOOTHING = 2
# Number of equal-width score bins used to search for the threshold.
SCORE_STEPS = 200

# Statistics are computed once per held-out fold, and once over all rows under this sentinel fold ID.
_NO_FOLD = NR_FOLDS


def build_comment_examples(
    fetched_comments: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each comment's latest text, date and label, with its ``role``: train, test or unlabelled."""
    return latest_comments(fetched_comments).selectExpr(
        "comment_id",
        "comment_date",
        "text",
        "hate_label",
        f"""CASE WHEN hate_label IS NULL THEN 'unlabelled'
                 WHEN comment_date < {sql_timestamp(test_from)} THEN 'train'
                 ELSE 'test' END AS role""",
    )


@dataclass(frozen=True)
class HateSpeechModel:
    """Word weights, and the minimum score at which a comment is classified as hate speech."""

    weights: DataFrame
    threshold: float

    @classmethod
    def load(cls, store: Store, run_name: str | None = None) -> HateSpeechModel:
        """Load the model saved by ``run_name``, or the latest model if no run is given."""
        settings = store.read_document(SETTINGS, run_name)
        if settings is None:
            raise FileNotFoundError(
                f"no hate speech model has been saved in {store.folder.path}"
            )
        return cls(
            (
                store.read_run(WEIGHTS_TABLE, run_name)
                if run_name
                else store.read(WEIGHTS_TABLE)
            ),
            settings["threshold"],
        )

    def label(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score`` and ``label``. The other columns must uniquely identify a row.

        The score is between 0 and 1, and is 0.5 if none of the words has a weight.
        """
        key_cols = [name for name in texts.columns if name != "text"]
        words = _with_words(texts).selectExpr(*key_cols, "explode_outer(words) AS word")
        scored = (
            skew_join(words, self.weights, "word", "left", spread_by=key_cols)
            .groupBy(*key_cols)
            .agg(expr(f"{_score_expr('weight')} AS score"))
        )
        return with_exprs(
            scored,
            label=f"if(score >= {self.threshold}D, '{HATE_SPEECH}', '{NEUTRAL}')",
        )


def train(run: Run, examples: DataFrame) -> None:
    """Fit the model on the training split and save it with the run."""
    with_folds = with_exprs(
        examples.filter("role = 'train'"),
        fold=f"pmod(unix_date(date(comment_date)), {NR_FOLDS})",
    )
    labelled, class_counts = run.scratch.measure(
        _with_words(with_folds.select("comment_id", "fold", "hate_label", "text")),
        *(
            f"{count_expr} AS {name}"
            for name, count_expr in _class_count_exprs().items()
        ),
    )
    word_stats = run.scratch.keep(_compute_word_statistics(labelled, class_counts))
    cutoff, threshold = _cross_validate(labelled, word_stats)
    selected_words = word_stats.filter(f"fold = {_NO_FOLD} AND chi_squared > {cutoff}")
    run.replace(WEIGHTS_TABLE, with_exprs(selected_words, weight=_weight_expr(cutoff)))
    run.put_document(SETTINGS, {"cutoff": cutoff, "threshold": threshold})


def compute_test_confusion_matrix(predictions: DataFrame) -> dict:
    """Count true and false positives and negatives on the test split."""
    confusion_matrix = predictions.filter("role = 'test'").selectExpr(
        f"count_if(label = '{HATE_SPEECH}' AND hate_label) AS true_positives",
        f"count_if(label = '{HATE_SPEECH}' AND NOT hate_label) AS false_positives",
        f"count_if(label = '{NEUTRAL}' AND NOT hate_label) AS true_negatives",
        f"count_if(label = '{NEUTRAL}' AND hate_label) AS false_negatives",
    )
    return confusion_matrix.first().asDict()


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", array_distinct(tokenize("text"))).drop("text")


def _weight_expr(cutoff: int) -> str:
    return f"CAST(log_ratio * greatest(1 - {cutoff} / chi_squared, 0) AS {WEIGHTS_TABLE.columns['weight']})"


def _score_expr(weight_expr: str) -> str:
    return f"1 / (1 + exp(-coalesce(double(sum({weight_expr})), 0D)))"


def _class_count_exprs() -> dict[str, str]:
    """Build aggregate expressions that count the hateful and neutral rows with each fold held out."""
    return {
        f"{name}_{fold}": f"count_if({condition} AND fold <> {fold})"
        for fold in range(NR_FOLDS + 1)
        for name, condition in (
            ("hateful", "hate_label"),
            ("neutral", "NOT hate_label"),
        )
    }


def _compute_word_statistics(
    labelled: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Compute ``log_ratio`` and ``chi_squared`` per word and held-out ``fold``, keeping rows above the lowest cutoff."""
    count_exprs = _class_count_exprs()
    fold_structs = ", ".join(
        f"""struct({fold} AS fold, {count_exprs[f"hateful_{fold}"]} AS hateful, {count_exprs[f"neutral_{fold}"]} AS neutral,
                   {class_counts[f"hateful_{fold}"]}D AS all_hateful, {class_counts[f"neutral_{fold}"]}D AS all_neutral)"""
        for fold in range(NR_FOLDS + 1)
    )
    rates = with_exprs(
        labelled.selectExpr("*", "explode(words) AS word")
        .groupBy("word")
        .agg(expr(f"array({fold_structs}) AS folds"))
        .selectExpr("word", "inline(folds)"),
        in_hateful="try_divide(hateful, all_hateful)",
        in_neutral="try_divide(neutral, all_neutral)",
        in_all="try_divide(hateful + neutral, all_hateful + all_neutral)",
        noise="try_divide(all_hateful + all_neutral, all_hateful * all_neutral)",
        prior=f"try_divide({SMOOTHING}, all_hateful + all_neutral)",
    )
    return rates.selectExpr(
        "word",
        "fold",
        "ln((in_hateful + prior) / (in_neutral + prior)) AS log_ratio",
        "try_divide(pow(in_hateful - in_neutral, 2), in_all * (1 - in_all) * noise) AS chi_squared",
    ).filter(f"chi_squared > {CUTOFFS[0]}")


def _cross_validate(labelled: DataFrame, word_stats: DataFrame) -> tuple[int, float]:
    """Return the cutoff and threshold that maximise balanced accuracy on the held-out folds.

    Only a fixed-size histogram of scores is collected to the driver.
    """
    words = labelled.selectExpr(
        "comment_id", "fold", "hate_label", "explode_outer(words) AS word"
    )
    score_bin_entries = ", ".join(
        f"{cutoff}, floor({SCORE_STEPS} * {_score_expr(_weight_expr(cutoff))})"
        for cutoff in CUTOFFS
    )
    histogram = (
        skew_join(words, word_stats, ["word", "fold"], "left", spread_by=["comment_id"])
        .groupBy("comment_id", "hate_label")
        .agg(expr(f"map({score_bin_entries}) AS steps"))
        .selectExpr("hate_label", "explode(steps) AS (cutoff, step)")
        .groupBy("cutoff", "step")
        .agg(
            *exprs(
                "count_if(hate_label) AS hateful", "count_if(NOT hate_label) AS neutral"
            )
        )
        .collect()
    )
    total_hateful = sum(row.hateful for row in histogram)
    total_neutral = sum(row.neutral for row in histogram)

    def scaled_youden_index(candidate: tuple[int, int]) -> int:
        """Return the true positive rate minus the false positive rate, scaled by a constant."""
        return sum(
            hateful * total_neutral - neutral * total_hateful
            for cutoff, step, hateful, neutral in histogram
            if cutoff == candidate[0] and step >= candidate[1]
        )

    # A comment with no weighted words must stay neutral, so only thresholds above 0.5 are candidates.
    cutoff, step = max(
        product(CUTOFFS, range(SCORE_STEPS // 2 + 1, SCORE_STEPS)),
        key=scaled_youden_index,
    )
    return cutoff, step / SCORE_STEPS
