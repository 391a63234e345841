"""The video comments in these tests are synthetic; "grzk" is a placeholder for a slur."""

from __future__ import annotations

import pytest

from snowtrawl.functions.columns import with_exprs
from snowtrawl.jobs import comment_flow, training
from snowtrawl.models import hate_speech
from snowtrawl.models.hate_speech import HateSpeechModel
from snowtrawl.queries.settings import HATE_SPEECH_TEST_FROM, LANGUAGE_TEST_FROM
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import COMMENTS
from tests.support import (
    CUTOFF,
    NOW,
    TRAINING_COMMENTS,
    at,
    comment,
    fetch,
    read_published_payloads,
    stopped_before_commit,
    collect_tuples,
    values,
)


def mean_recall(report):
    hate_recall = report["true_positives"] / (
        report["true_positives"] + report["false_negatives"]
    )
    neutral_recall = report["true_negatives"] / (
        report["true_negatives"] + report["false_positives"]
    )
    return (hate_recall + neutral_recall) / 2


def test_language_detection_accuracy_on_held_out_data(spark, sample_dir):
    workspace = Workspace.trial(spark, sample_dir)
    predictions_df = training.detect_languages(workspace, LANGUAGE_TEST_FROM)
    label_matches = values(
        predictions_df.filter("role = 'test'"), "language_code <=> language_label"
    )
    report = workspace.store.read_document(training.LANGUAGE_REPORT)
    assert report == {
        "nr_test": len(label_matches),
        "accuracy": pytest.approx(sum(label_matches) / len(label_matches)),
    }
    assert report["nr_test"] > 50
    assert report["accuracy"] > 0.9


def test_language_detection_learns_only_from_training_text(workspace_with):
    examples = [
        ("the weather", "EN", "2024-01-01"),
        ("ο καιρός 2024", "EL", "2024-01-01"),
        ("WEATHERED", "XX", "2024-12-01"),
        ("καιρό", None, "2024-01-01"),
        ("2024 😀", None, "2024-01-01"),
        ("さろ", None, "2024-01-01"),
        (None, "FR", "2024-01-01"),
    ]
    fetches = [
        fetch(id, date, full_chat={"about": text}, language_label=label)
        for id, (text, label, date) in enumerate(examples)
    ]
    predictions_df = training.detect_languages(
        workspace_with(channel_fetches=fetches * 2), CUTOFF
    )
    codes = [
        code
        for _, code in collect_tuples(predictions_df, "channel_id", "language_code")
    ]
    assert codes == ["EN", "EL", "EN", "EL", None, None, None]


def test_hate_speech_mean_recall_on_held_out_data(spark, sample_dir):
    workspace = Workspace.trial(spark, sample_dir)
    scored_df = training.classify_comments(workspace, HATE_SPEECH_TEST_FROM)
    report = workspace.store.read_document(training.HATE_SPEECH_REPORT)
    assert sum(report.values()) == scored_df.filter("role = 'test'").count()
    assert mean_recall(report) > 0.8


def test_near_duplicates_do_not_cause_overfitting(spark, sample_dir, store):
    examples_df = hate_speech.build_comment_examples(
        Landed(spark, sample_dir).read(COMMENTS), HATE_SPEECH_TEST_FROM
    )
    duplicates_df = examples_df.selectExpr("*", "explode(sequence(1, 50)) AS copy")
    duplicates_df = with_exprs(
        duplicates_df,
        comment_id="comment_id || '/' || copy",
        text="text || ' ' || copy",
    )
    with store.begin("train") as run:
        hate_speech.train(run, duplicates_df)
    assert (
        mean_recall(
            hate_speech.compute_test_confusion_matrix(
                HateSpeechModel.load(store).label(examples_df)
            )
        )
        > 0.8
    )


def test_scores_ignore_case_and_test_labels(workspace_with, large_scale):
    mislabeled_comments = [
        comment(f"t{i}", "nice", "2024-10-01", hate_label=True) for i in range(60)
    ]
    unlabeled_comments = [
        comment("a", "GRZK!"),
        comment("b", "grzk!"),
        comment("c", None),
        comment("d", "unseen"),
    ]
    workspace = workspace_with(
        video_comments=TRAINING_COMMENTS + mislabeled_comments + unlabeled_comments * 2
    )
    scored_df = training.classify_comments(workspace, CUTOFF)

    predictions = {
        id: prediction
        for id, *prediction in collect_tuples(scored_df, "comment_id", "score", "label")
    }
    assert scored_df.count() == len(predictions) == 104
    assert predictions["a"] == predictions["b"]
    assert predictions["a"][1] == "hate speech"
    assert predictions["c"] == predictions["d"] == [0.5, "neutral"]
    assert predictions["t0"][1] == "neutral"


def test_single_class_training_data_yields_neutral_predictions(workspace_with):
    scored_df = training.classify_comments(
        workspace_with(video_comments=TRAINING_COMMENTS[:10]), CUTOFF
    )
    assert set(collect_tuples(scored_df, "score", "label")) == {(0.5, "neutral")}


def test_training_returns_the_model_for_the_requested_cutoff(workspace_with):
    workspace = workspace_with(video_comments=TRAINING_COMMENTS)
    cutoffs = (at("2024-01-01"), CUTOFF, at("2024-01-01"))
    early_model, late_model, rerun_model = (
        training.train_hate_speech(workspace, cutoff) for cutoff in cutoffs
    )
    assert (
        collect_tuples(rerun_model.weights)
        == collect_tuples(early_model.weights)
        != collect_tuples(late_model.weights)
    )


def test_loading_a_missing_model_fails(store):
    with pytest.raises(FileNotFoundError):
        HateSpeechModel.load(store)


def test_comment_flow_writes_counts_and_is_idempotent_after_interruption(
    workspace_with,
):
    thumbnails = {"v1": b"\x89PNG", "v2": b"", "v3": b"not in the top two"}
    workspace = workspace_with(
        search_keywords=[{"keyword": "Clima 24"}],
        videos=[
            {"video_id": id, "region_code": "IT", "thumbnail": image}
            for id, image in thumbnails.items()
        ],
        video_comments=[
            *TRAINING_COMMENTS,
            comment("both", "clima, 24 grzk", likes=2),
            comment("liked", 'a "hate speech",\nline', likes=1),
            comment("neither", "24 clima grzk", likes=0),
            comment("no_image", "grzk", likes=1, video_id="v2"),
            comment("not_top", "grzk", likes=1, video_id="v3"),
        ],
    )
    store = workspace.store
    with stopped_before_commit("comments"):
        comment_flow.label_top_comments(workspace, "IT", 2, CUTOFF, NOW)
    for _ in range(2):
        labeled_df = comment_flow.label_top_comments(workspace, "IT", 2, CUTOFF, NOW)

    expected = [("both", "hate speech", 4), ("liked", "neutral", 4)]
    assert collect_tuples(labeled_df, "comment_id", "label", "image_bytes") == expected
    assert store.read_document(comment_flow.COUNT_DOCUMENT) == {
        "nr_comments": 2,
        "nr_hate_speech": 1,
    }
    route_counts = collect_tuples(
        store.read(comment_flow.ROUTES).groupBy("route").count()
    )
    assert route_counts == [("keyword", 1), ("liked", 3), ("thumbnail", 4)]
    assert collect_tuples(store.read(comment_flow.THUMBNAILS)) == [("v1", b"\x89PNG")]
    uuids = [payload["uuid"] for payload in read_published_payloads(store, "comments")]
    assert len(uuids) == len(set(uuids)) == 4
    assert set(values(labeled_df, "uuid")) < set(uuids)
