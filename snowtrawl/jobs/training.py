"""Train a model, score all rows and evaluate it on a time-based holdout set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snowtrawl.functions.time import run_name
from snowtrawl.models import hate_speech, language
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import COMMENTS, FETCHES

CHANNEL_LANGUAGES = Table(
    "channel_languages",
    {
        "channel_id": "bigint",
        "role": "string",
        "language_label": "string",
        "language_code": "string",
    },
)
COMMENT_SCORES = Table(
    "comment_scores",
    {
        "comment_id": "string",
        "role": "string",
        "hate_label": "boolean",
        "score": "double",
        "label": "string",
    },
)
LANGUAGE_REPORT = "language_report"
HATE_SPEECH_REPORT = "hate_speech_report"


def detect_languages(workspace: Workspace, test_from: datetime) -> DataFrame:
    """Train and save a language model for the profiling job, and predict each profiled channel's language code.

    Snapshots fetched at or after ``test_from`` form the test set; the test accuracy is stored as the
    document ``language_report``.
    """

    def train_and_evaluate(run: Run) -> None:
        examples = run.scratch.keep(
            language.channel_examples(workspace.landed.read(FETCHES), test_from)
        )
        model = language.LanguageModel.train(run, examples)
        run.replace(CHANNEL_LANGUAGES, model.detect(examples))
        run.put_document(
            LANGUAGE_REPORT, language.held_out_accuracy(run.written(CHANNEL_LANGUAGES))
        )

    name = run_name("languages", test_from)
    workspace.store.run_once(name, train_and_evaluate)
    return workspace.store.read_run(CHANNEL_LANGUAGES, name)


def train_hate_speech(
    workspace: Workspace, cutoff: datetime
) -> hate_speech.HateSpeechModel:
    """Train a classifier on the labelled comments dated before ``cutoff``, save it and return the loaded model."""
    examples = hate_speech.build_comment_examples(
        workspace.landed.read(COMMENTS), cutoff
    )
    name = run_name("train-hate-speech", cutoff)
    workspace.store.run_once(name, lambda run: hate_speech.train(run, examples))
    return hate_speech.HateSpeechModel.load(workspace.store, name)


def classify_comments(workspace: Workspace, test_from: datetime) -> DataFrame:
    """Train the hate speech classifier and label every comment.

    Comments dated at or after ``test_from`` form the test set; its confusion matrix is stored as
    the document ``hate_speech_report``.
    """
    model = train_hate_speech(workspace, test_from)

    def classify_and_evaluate(run: Run) -> None:
        examples = hate_speech.build_comment_examples(
            workspace.landed.read(COMMENTS), test_from
        )
        run.replace(COMMENT_SCORES, model.label(examples.drop("comment_date")))
        run.put_document(
            HATE_SPEECH_REPORT,
            hate_speech.compute_test_confusion_matrix(run.written(COMMENT_SCORES)),
        )

    name = run_name("classify-comments", test_from)
    workspace.store.run_once(name, classify_and_evaluate)
    return workspace.store.read_run(COMMENT_SCORES, name)
