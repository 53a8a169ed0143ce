"""Tests for the ML and approximate jobs on posts and search queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sparkathlon.plans.text import comment_flags, topic_text
from sparkathlon.plans.vectors import pair_relevance
from sparkathlon.plans.vectors.cross_language_retrieval import (
    cross_language_retrieval_job,
)
from sparkathlon.plans.vectors.pairing import one_to_one_pairing
from sparkathlon.plans.vectors.ridge_topic import ridge_topic_job
from sparkathlon.plans.vectors.topic_vector import topic_vector_job
from sparkathlon.sources.tables import RELEVANCE_GRADES, MODERATION_FLAGS
from tests.brute_force import greedy_matching
from tests.support import (
    to_indexed_pandas,
    pairwise_auc,
    read_table,
    l2_normalize,
    get_valid_embeddings,
    read_output_csv,
    read_output_report,
)


@pytest.fixture(scope="module")
def posts(tables) -> pd.DataFrame:
    posts = read_table(tables, "posts").sort_index()
    return posts.assign(topic=posts.topic.where(posts.topic != "unsorted"))


def topic_accuracy(predictions: pd.DataFrame, posts: pd.DataFrame) -> float:
    assert list(predictions.index) == list(
        posts.index[posts.split.isin(["valid", "test"])]
    )
    validation = predictions.join(posts.topic).query("split == 'valid'").dropna()
    return (validation.topic == validation.predicted_topic).mean()


def test_text_topic_classifier_accuracy(spark, posts, exported, tmp_path):
    result = to_indexed_pandas(
        topic_text.run(spark, exported("posts"), str(tmp_path)).rows
    )
    assert result.predicted_topic.isin(posts.topic.dropna()).all()
    assert (
        topic_accuracy(result, posts)
        == read_output_report(tmp_path)["valid"]["accuracy"]
        >= 0.65
    )


def test_comment_flags_label_counts_and_auc(spark, posts, exported, tmp_path):
    result = to_indexed_pandas(
        comment_flags.run(spark, exported("posts"), str(tmp_path)).rows
    )
    train = posts.loc[posts.split == "train", list(MODERATION_FLAGS)]
    report = read_output_report(tmp_path)
    assert (
        result.groupby("flag").train_positives.max().to_dict() == train.sum().to_dict()
    )
    assert report["train_posts_by_flag_count"] == {
        str(n): (train.sum(axis=1) == n).sum() for n in range(7)
    }
    validation_scores = result[result.split == "valid"].groupby("flag").probability
    auc_by_flag = {
        flag: pairwise_auc(posts[flag], scores) for flag, scores in validation_scores
    }
    assert (
        report["valid_auc"] == pytest.approx(auc_by_flag)
        and np.mean(list(auc_by_flag.values())) >= 0.8
    )
    assert len(read_output_csv(tmp_path / "answers")[-1]["answer"].split()) == len(
        MODERATION_FLAGS
    )


def test_vector_topic_classifier_accuracy_and_probabilities(spark, tables, posts):
    result = to_indexed_pandas(topic_vector_job(spark, tables))
    assert topic_accuracy(result, posts) >= 0.6
    assert list(result.predicted_topic.notna()) == list(
        result.index.isin(get_valid_embeddings(posts)[0].index)
    )
    probabilities = np.stack(result.probabilities.dropna())
    topics = np.unique(posts.topic.dropna())
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(topics[probabilities.argmax(axis=1)]) == list(
        result.predicted_topic.dropna()
    )


def test_ridge_topic_classifier_matches_closed_form_solution(spark, tables, posts):
    embedded_posts, vectors = get_valid_embeddings(posts)
    fit_mask = (
        embedded_posts.split.isin(["train", "valid"]) & embedded_posts.topic.notna()
    )
    test_mask = embedded_posts.split == "test"
    features = np.column_stack([l2_normalize(vectors), np.ones(len(embedded_posts))])
    targets = pd.get_dummies(embedded_posts.topic[fit_mask])
    x = features[fit_mask]
    scores = features[test_mask] @ np.linalg.solve(
        x.T @ x + np.diag([1] * 32 + [0]), x.T @ (2.0 * targets.to_numpy() - 1)
    )
    result = to_indexed_pandas(ridge_topic_job(spark, tables))
    assert list(result.predicted_topic) == list(targets.columns[scores.argmax(axis=1)])
    assert list(result.margin) == pytest.approx(list(scores.max(axis=1)))


def test_pair_relevance_accuracy_and_store_reuse(
    spark, tables, posts, exported, tmp_path
):
    store_path = str(tmp_path / "store")
    result = to_indexed_pandas(
        pair_relevance.run(
            spark, exported("post_pairs"), str(tmp_path / "first"), tables, store_path
        ).rows
    )
    pairs = (
        read_table(tables, "post_pairs")
        .query("split in ('valid', 'test')")
        .sort_index()
    )
    post_ids = pairs[["left_post_id", "right_post_id"]]
    assert list(result.predicted.notna()) == list(
        post_ids.isin(list(get_valid_embeddings(posts)[0].index)).all(axis=1)
    )
    left_authors, right_authors = (
        post_ids[column].map(posts.author_id) for column in post_ids
    )
    assert list(result.same_author) == list(left_authors == right_authors)
    eval_mask = (
        (pairs.split == "valid")
        & pairs.relevance.isin(RELEVANCE_GRADES)
        & result.predicted.notna()
    )
    assert (result.predicted == pairs.relevance)[eval_mask].mean() >= 0.6
    rerun = pair_relevance.run(
        spark, "no such folder", str(tmp_path / "second"), "no such folder", store_path
    )
    assert to_indexed_pandas(rerun.rows).equals(result)


def test_cross_language_retrieval(spark, tables, posts):
    queries, _ = get_valid_embeddings(
        read_table(tables, "search_queries").query("split in ('valid', 'test')")
    )
    result = to_indexed_pandas(cross_language_retrieval_job(spark, tables))
    corpus = get_valid_embeddings(posts)[0].embedding.map(tuple)
    assert list(result.index) == list(queries.index)
    assert list(result.answer) == [f"doc_{post_id:05d}" for post_id in result.post_id]
    eval_mask = (queries.split == "valid") & queries.correct_post_id.isin(corpus.index)
    assert (
        result.post_id.map(corpus) == queries.correct_post_id.map(corpus.to_dict())
    )[eval_mask].mean() >= 0.8


def test_one_to_one_pairing(spark, tables, posts):
    embedded_posts, vectors = get_valid_embeddings(posts)
    vectors_by_id = dict(zip(embedded_posts.index, l2_normalize(vectors)))
    pairs = read_table(tables, "post_pairs")
    candidates = {
        pair
        for pair in zip(pairs.left_post_id, pairs.right_post_id)
        if len(vectors_by_id.keys() & pair) == 2
    }
    expected = greedy_matching(
        (left, right, round(vectors_by_id[left] @ vectors_by_id[right], 12))
        for left, right in candidates
    )
    assert {row[:2] for row in one_to_one_pairing(spark, tables).collect()} == {
        pair[:2] for pair in expected
    }
