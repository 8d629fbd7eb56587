"""Test the ML models for quality on holdout data and for data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, translate

from patronlens.models import outlook, sentiment
from patronlens.plans import learning
from patronlens.plans.common import load_purchases_and_reviews
from patronlens.plans.learning import CUTOFF
from patronlens.plans.sql_parts import EVENTS_CTE, LINES_CTE, REVIEWERS_CTE
from patronlens.sources.dataset import Dataset
from tests import made_up_shop
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

SALES_CTE = f"""{LINES_CTE},
sales AS (
    SELECT *, invoice_date < '{CUTOFF}' AS is_history FROM lines
    WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
)"""

parametrize_sample_and_edge_case_data = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_column_arrays(result):
    return [
        np.array(column) for column in zip(*collect_sorted_rows(result), strict=True)
    ]


@pytest.mark.parametrize(
    "plan",
    [
        learning.sentiment_classifier,
        learning.learned_review_score,
        learning.keyword_synonyms,
        learning.review_topics,
        learning.inferred_customer_sentiment,
        learning.customer_segments,
        learning.churn_prediction,
        learning.spend_forecast,
        learning.product_recommendations,
    ],
    ids=lambda plan: plan.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_sentiment_model_meets_holdout_accuracy_threshold(spark, sample_dir):
    holdout_sql = (
        "SELECT label_id, coalesce(sentiment, -1) FROM labeled_review WHERE holdout"
    )
    expected_ids, labels = to_column_arrays(run_sql(holdout_sql, sample_dir))
    ids, probabilities, predicted = to_column_arrays(
        learning.sentiment_classifier(spark, sample_dir)
    )

    assert list(ids) == list(expected_ids)
    assert all(
        (probabilities >= 0)
        & (probabilities <= 1)
        & (predicted == (probabilities >= 0.5))
    )
    assert np.mean((predicted == labels)[labels >= 0]) >= 0.75


def test_sentiment_model_ignores_holdout_rows_and_letter_case(
    spark, awkward_dir, tmp_path
):
    labeled_df = Dataset(spark, awkward_dir).judged_reviews()
    mixed_case_df = labeled_df.withColumn(
        "review_str", translate("review_str", "dglotu", "DGLOTU")
    )

    model = sentiment.train_sentiment_model(labeled_df, str(tmp_path / "all"))
    train_only_model = sentiment.train_sentiment_model(
        labeled_df.filter("NOT holdout"), str(tmp_path / "blind")
    )

    scored_df = model.score(labeled_df).drop("review_str")
    assert_same_rows(
        scored_df, train_only_model.score(mixed_case_df).drop("review_str")
    )
    holdout_rows = scored_df.filter("holdout AND sentiment IS NOT NULL").collect()
    accuracy = np.mean([row.sentiment == row.positive_review for row in holdout_rows])
    assert model.holdout_accuracy(labeled_df) == pytest.approx(accuracy)


def test_learned_review_score_handles_negation(spark, tmp_path):
    examples = [
        ("good plot", 1),
        ("not good", 0),
        ("dull plot", 0),
        ("superb", 1),
        (None, None),
    ]
    reviews = [("7", "not good"), ("7", "Superb!"), ("7", "good plot"), (None, "dull")]
    tables = {
        "labeled_review": [
            (n, *example, False) for n, example in enumerate(examples * 30)
        ],
        "movie_review": [
            made_up_shop.make_review(cid=cid, text=text) for cid, text in reviews
        ],
    }
    scores = learning.learned_review_score(spark, made_up_shop.write(tmp_path, tables))
    assert_same_rows(
        scores.drop("mean_probability"), [("7", 3, 2, 2, 2), (None, 0, 0, 0, 0)]
    )


def test_words_in_similar_contexts_are_suggested_as_synonyms(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        f"the {rng.choice(['plot', 'cast', 'music'])} was "
        f"{rng.choice(['good', 'FINE', 'superb', 'so'])} and I liked it"
        for _ in range(400)
    ]
    tables = {
        "movie_review": [
            made_up_shop.make_review(text=text) for text in [*texts, None, "", "good"]
        ],
        "review_keywords": [("Fine", 1), ("plot", None), ("never used", 1)],
        "stop_words": [("SO",)],
    }
    synonyms = learning.keyword_synonyms(spark, made_up_shop.write(tmp_path, tables))
    assert_same_rows(
        synonyms.filter("synonym_rank <= 2").select("keyword", "token", "is_listed"),
        [
            *(("good", "fine", True), ("good", "superb", False)),
            *(("fine", "good", True), ("fine", "superb", False)),
            *(("plot", "cast", False), ("plot", "music", False)),
        ],
    )


def test_synonyms_exclude_words_with_opposite_polarity(spark, tmp_path):
    rng = random.Random(1)
    polarity_groups = [["good", "fine", "superb"], ["bad", "dull", "awful"]]
    texts = [
        " ".join(f"It was {w} to me." for w in rng.choices(words, k=3))
        for words in polarity_groups * 150
    ]
    tables = {
        "movie_review": [made_up_shop.make_review(text=text) for text in texts],
        "review_keywords": [("good", 1), ("bad", -1)],
    }
    synonyms = learning.keyword_synonyms(spark, made_up_shop.write(tmp_path, tables))
    assert_same_rows(
        synonyms.select("keyword", "token", "leaning"),
        [
            ("good", "fine", 1),
            ("good", "superb", 1),
            ("bad", "dull", -1),
            ("bad", "awful", -1),
        ],
    )


def test_topic_model_recovers_known_topics(spark, tmp_path):
    rng = random.Random(2)
    topics = ["space", "crime", "sport", "music", "ocean"]

    def generate_review(customer):
        words = (f"{topics[customer % 5]}_{rng.randrange(60)}" for _ in range(10))
        return made_up_shop.make_review(
            cid=str(customer), text=f"The {' '.join(words)}"
        )

    reviews = [generate_review(n % 50) for n in range(1500)]
    reviews += [
        made_up_shop.make_review(1, cid, text)
        for cid in ("99", None)
        for text in ("", None)
    ]
    topic_shares = learning.review_topics(
        spark, made_up_shop.write(tmp_path, {"movie_review": reviews})
    )

    total_share, on_topic_share = Counter(), Counter()
    for customer, _, terms, share in collect_sorted_rows(topic_shares):
        total_share[customer] += share
        on_topic_share[customer] += (
            share * terms.count(topics[customer % 5]) / len(terms.split())
        )
    assert total_share == pytest.approx(dict.fromkeys([*range(50), 99], 1))
    assert (on_topic_share.total() - on_topic_share[99]) / 50 > 0.7


@pytest.mark.parametrize(
    "texts", [None, ["a fine plot", "The", "dull", "7", None], [None] * 5]
)
def test_topic_shares_sum_to_one_for_every_reviewer(spark, sample_dir, tmp_path, texts):
    data_dir = sample_dir
    if texts:
        reviews = [
            made_up_shop.make_review(n, str(n % 25), texts[n % 5]) for n in range(50)
        ]
        data_dir = made_up_shop.write(
            tmp_path, {"movie_review": reviews, "stop_words": [("the",)]}
        )
    share_totals = (
        learning.review_topics(spark, data_dir).groupBy("customer_id").sum("share")
    )
    expected_sql = (
        f"WITH {REVIEWERS_CTE} SELECT customer_id, 1.0::DOUBLE FROM reviewers"
    )
    assert_same_rows(share_totals, run_sql(expected_sql, data_dir))


@parametrize_sample_and_edge_case_data
def test_inferred_sentiment_matches_closed_form_solution(spark, data_dir):
    edges_sql = f"""
        WITH {REVIEWERS_CTE} SELECT DISTINCT customer_id, stock_code, review_score / review_count
        FROM user_purchase LEFT JOIN reviewers USING (customer_id)
        WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL"""
    buyers, products, shares = to_column_arrays(run_sql(edges_sql, data_dir))
    customers, first_edge_idx, row_idx = np.unique(
        buyers, return_index=True, return_inverse=True
    )
    col_idx = np.unique(products, return_inverse=True)[1]
    adjacency = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    adjacency[row_idx, col_idx] = 1
    observed_shares = shares[first_edge_idx].astype(float)
    is_unlabeled = np.isnan(observed_shares)
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
        adjacency / adjacency.sum(axis=0)
    ).T
    solution = np.linalg.solve(
        np.eye(len(customers)) - 0.85 * is_unlabeled[:, None] * transition_matrix,
        np.where(is_unlabeled, 0.15 * np.nanmean(observed_shares), observed_shares),
    )
    assert_same_rows(
        learning.inferred_customer_sentiment(spark, data_dir),
        zip(
            customers.tolist(), (~is_unlabeled).tolist(), solution.tolist(), strict=True
        ),
    )


def compute_min_clustering_cost(points, cluster_count):
    rng, costs = np.random.default_rng(1), []
    for _ in range(40):
        centroids = rng.choice(points, cluster_count, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == n].mean(axis=0) for n in np.unique(nearest)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@parametrize_sample_and_edge_case_data
def test_segments_have_near_optimal_clustering_cost(spark, data_dir):
    features_sql = f"""
        WITH {EVENTS_CTE}
        SELECT customer_id, ln(1 + greatest(sum(amount), 0)::DOUBLE), ln(1 + count(review)),
               coalesce(avg(positive), 0)
        FROM events GROUP BY customer_id"""
    expected_customers, *columns = to_column_arrays(run_sql(features_sql, data_dir))
    points = np.column_stack(
        [(values - values.mean()) / values.std() for values in columns]
    )

    customers, segments = to_column_arrays(learning.customer_segments(spark, data_dir))

    assert list(customers) == list(expected_customers) and set(segments) == set(
        range(5)
    )
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert (
        (points - centroids[segments]) ** 2
    ).sum() <= 1.5 * compute_min_clustering_cost(points, 5)


def test_identical_customers_share_one_segment(spark, tmp_path):
    input_dir = made_up_shop.write(
        tmp_path, {"user_purchase": [*map(made_up_shop.line, range(3))]}
    )
    assert_same_rows(
        learning.customer_segments(spark, input_dir), [(0, 0), (1, 0), (2, 0)]
    )


def test_two_customer_profiles_produce_two_segments(spark, tmp_path):
    tables = {
        "user_purchase": [made_up_shop.line(1), made_up_shop.line(2)],
        "movie_review": [made_up_shop.make_review(cid="3")],
    }
    segments = learning.customer_segments(spark, made_up_shop.write(tmp_path, tables))
    segment_by_customer = dict(segments.collect())
    assert segment_by_customer[1] == segment_by_customer[2] != segment_by_customer[3]


@parametrize_sample_and_edge_case_data
def test_churn_prediction_meets_auc_threshold(spark, data_dir):
    labels_sql = f"""
        WITH {SALES_CTE}
        SELECT customer_id, bool_and(is_history OR invoice_date >= '2022-01-01')::INT
        FROM sales GROUP BY customer_id HAVING bool_or(is_history)"""
    predictions = learning.churn_prediction(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.select(["customer_id", "churned"]), run_sql(labels_sql, data_dir)
    )

    _, churned, probabilities = to_column_arrays(predictions)
    assert all((probabilities >= 0) & (probabilities <= 1))
    if len(probabilities) >= 300:
        margins = np.subtract.outer(
            probabilities[churned == 1], probabilities[churned == 0]
        )
        assert np.mean((np.sign(margins) + 1) / 2) >= 0.65


@parametrize_sample_and_edge_case_data
def test_spend_forecast_beats_last_quarter_and_constant_baselines(spark, data_dir):
    spend_sql = f"""
        WITH {SALES_CTE}
        SELECT customer_id,
               sum(if(amount > 0 AND quarter = '2021-07-01', amount, 0))::DOUBLE,
               sum(if(amount > 0 AND quarter = '{CUTOFF}', amount, 0))::DOUBLE
        FROM (SELECT *, date_trunc('quarter', invoice_date) AS quarter FROM sales)
        GROUP BY customer_id HAVING bool_or(is_history)"""
    expected_customers, last_quarter, next_quarter = to_column_arrays(
        run_sql(spend_sql, data_dir)
    )

    customers, actual, predicted = to_column_arrays(
        learning.spend_forecast(spark, data_dir)
    )

    assert list(customers) == list(expected_customers) and actual == pytest.approx(
        next_quarter
    )
    assert all(np.isfinite(predicted) & (predicted >= 0))
    if len(customers) >= 300:
        target = np.log1p(actual)
        msle = np.mean((np.log1p(predicted) - target) ** 2)
        assert msle < min(np.mean((np.log1p(last_quarter) - target) ** 2), target.var())


def test_predictions_use_only_data_before_cutoff(spark, sample_dir):
    purchases, reviews = load_purchases_and_reviews(Dataset(spark, sample_dir))
    past_purchases = purchases.filter(col("invoice_date") < CUTOFF)
    past_reviews = reviews.filter(col("delivery_date") < CUTOFF)
    assert_same_rows(
        outlook.churn_prediction(purchases, reviews, CUTOFF).drop("churned"),
        outlook.churn_prediction(past_purchases, past_reviews, CUTOFF).drop("churned"),
    )
    assert_same_rows(
        outlook.spend_forecast(purchases, CUTOFF).drop("actual_spend"),
        outlook.spend_forecast(past_purchases, CUTOFF).drop("actual_spend"),
    )


@parametrize_sample_and_edge_case_data
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    purchases_sql = f"""
        WITH {SALES_CTE}
        SELECT DISTINCT customer_id, stock_code, is_history
        FROM sales WHERE stock_code IS NOT NULL"""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    for customer, product, is_history in collect_sorted_rows(
        run_sql(purchases_sql, data_dir)
    ):
        (past_purchases if is_history else future_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_df = learning.product_recommendations(spark, data_dir)

    rankings = defaultdict(list)
    for customer, rank, product in sorted(collect_sorted_rows(recommendations_df)):
        rankings[customer].append(product)
        assert rank == len(rankings[customer])

    assert rankings.keys() <= past_purchases.keys()
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        candidates = [product for product in best_sellers if product not in products]
        assert (
            len(rankings[customer])
            == len({*rankings[customer]} & {*candidates})
            == len(candidates[:10])
        )
        hits += len(future_purchases[customer].intersection(rankings[customer]))
        baseline_hits += len(future_purchases[customer].intersection(candidates[:10]))
    assert len(past_purchases) < 300 or hits >= 1.5 * baseline_hits
