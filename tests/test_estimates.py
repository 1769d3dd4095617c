"""Tests comparing sketches with exact results, and models with baselines on held-out rows."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.support import assert_same_rows, march, collect_sorted, run_sql
from wildclime import schemas
from wildclime.plans import location_types
from wildclime.plans.threat_model import score_threat
from wildclime.plans.wind_model import estimate_wind
from wildclime.queries import estimates
from wildclime.queries.reports import location_stats
from wildclime.queries.shared_sql import MEMBERS


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_species_counts_are_within_tolerance(spark, data_dir):
    query = f"""
        WITH {MEMBERS}
        SELECT area, count(DISTINCT location_id), count(DISTINCT common_name)
        FROM members LEFT JOIN species USING (location_id) WHERE kind = 'region'
        GROUP BY ALL ORDER BY ALL"""
    _, exact_counts = run_sql(data_dir, query)
    assert collect_sorted(estimates.approx_species_per_region(spark, data_dir)) == [
        (region, num_locations, pytest.approx(num_species, rel=0.03))
        for region, num_locations, num_species in exact_counts
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""
        WITH {MEMBERS}
        SELECT area, date_trunc('month', date)::DATE, list(temperature ORDER BY temperature)
        FROM members JOIN weather USING (location_id)
        WHERE kind = 'region' AND temperature IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted(estimates.approx_temperature_quantiles(spark, data_dir))
    for row, (region, month, values) in zip(
        actual, run_sql(data_dir, query)[1], strict=True
    ):
        count = len(values)
        assert row[:3] == (region, month, count)
        for quantile, value in zip((0.05, 0.5, 0.95), row[3:]):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_similar_locations_has_high_recall_and_no_false_positives(
    spark, data_dir
):
    query = """
        WITH sets AS (
            SELECT location_id, common_name, count(*) OVER (PARTITION BY location_id) AS size
            FROM species WHERE common_name <> '' GROUP BY location_id, common_name)
        SELECT a.location_id, b.location_id, count(*), count(*) / (a.size + b.size - count(*)) AS j
        FROM sets a JOIN sets b USING (common_name) WHERE a.location_id < b.location_id
        GROUP BY a.location_id, b.location_id, a.size, b.size HAVING j >= 0.5"""
    exact_pairs = set(run_sql(data_dir, query)[1])
    approx_pairs = set(
        collect_sorted(estimates.approx_similar_locations(spark, data_dir))
    )
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.98 * len(exact_pairs)


def test_clusters_are_compact_converged_deterministic_and_persisted(
    spark, medium_dir, store
):
    clusters_pdf = estimates.cluster_locations(spark, medium_dir).toPandas()
    features = clusters_pdf[
        ["avg_temp", "species_count", "recent_temp_anomaly", "avg_wind_speed"]
    ]
    features = features.assign(species_count=np.log1p(features.species_count))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        clusters_pdf.distance, distances[clusters_pdf.index, clusters_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.98
    temperature_bins = np.array_split(features.sort_values("avg_temp").values, 5)
    assert (clusters_pdf.distance**2).sum() < sum(
        ((g - g.mean(axis=0)) ** 2).sum() for g in temperature_bins
    )

    rerun_df = location_types.cluster_by_stats(
        store, location_stats(spark, medium_dir).repartition(7)
    )
    assert_same_rows(rerun_df.collect(), clusters_pdf.itertuples(index=False))
    stored_df = store.read(location_types.CLUSTER_MEANS).where("feature = 'warmth'")
    assert np.allclose(
        [mean for *_, mean in collect_sorted(stored_df)], centroids.avg_temp
    )
    assert store.read(location_types.FEATURE_SCALING).count() == 4


def test_wind_estimates_outperform_location_mean_baseline(spark, medium_dir):
    imputed_pdf = estimates.impute_missing_wind(spark, medium_dir).toPandas()
    assert (
        len(imputed_pdf) == run_sql(medium_dir, "SELECT count(*) FROM weather")[1][0][0]
    )
    assert (imputed_pdf.estimated_wind >= 0).all()
    assert imputed_pdf.filled_wind.equals(
        imputed_pdf.observed_wind.fillna(imputed_pdf.estimated_wind)
    )
    observed_pdf = imputed_pdf.dropna(subset="observed_wind")
    wind = observed_pdf.observed_wind
    wind_by_location = observed_pdf.groupby("location_id").observed_wind
    leave_one_out_mean = (wind_by_location.transform("sum") - wind) / (
        wind_by_location.transform("size") - 1
    )
    assert ((observed_pdf.estimated_wind - wind) ** 2).mean() < 0.9 * (
        (leave_one_out_mean - wind) ** 2
    ).mean()


def test_wind_estimates_have_no_target_leakage(frame):
    weather = [
        (n, 1 + n // 9, march(n), None, 50.0, n % 2 * 50.0) for n in range(1, 10)
    ]

    def compute_estimates(wind_speeds):
        details = [
            (n, 1 + n // 9, march(n), wind) for n, wind in enumerate(wind_speeds, 1)
        ]
        input_dfs = frame(schemas.WEATHER, weather), frame(
            schemas.WEATHER_DETAILS, details
        )
        return [row[3] for row in collect_sorted(estimate_wind(*input_dfs)[0])]

    other_speeds = [4.1, 9.3, 0.0, 8.7, None, 7.9]
    baseline = compute_estimates([10.1, *other_speeds])
    with_outlier = compute_estimates([float("inf"), *other_speeds])
    assert baseline[0] == with_outlier[0] and baseline[1:] != with_outlier[1:]
    assert np.isfinite(with_outlier).all()
    for speed in (5.0, 5e6, 1e300):
        assert (
            compute_estimates([speed]) == [None] + [pytest.approx(speed, rel=1e-12)] * 8
        )


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_threat_scores_outperform_trend_baseline_and_are_calibrated(spark, medium_dir):
    listings_df = spark.read.parquet(f"{medium_dir}/species_records.parquet")
    scores_df, metrics = score_threat(listings_df)
    sorted_pdf = listings_df.toPandas().sort_values("src_pos")
    latest_pdf = sorted_pdf.drop_duplicates("scientific_name", keep="last")
    species_pdf = scores_df.toPandas().merge(latest_pdf, validate="one_to_one")
    assert len(species_pdf) == len(latest_pdf) and species_pdf.score.between(0, 1).all()
    labeled_pdf = species_pdf.dropna(subset="label")
    trend_baseline = labeled_pdf.groupby(
        "population_status", dropna=False
    ).label.transform("mean")
    assert metrics.auc == pytest.approx(
        area_under_curve(labeled_pdf.label, labeled_pdf.score), abs=0.002
    )
    assert metrics.auc > area_under_curve(labeled_pdf.label, trend_baseline)
    assert labeled_pdf.score.mean() == pytest.approx(labeled_pdf.label.mean(), abs=0.02)


def test_threat_scores_have_no_target_leakage(frame):
    rng = random.Random(1)
    categories = ["Endangered", "Least Concern", "Extinct", None]
    other_rows = [
        (n, f"Avis {n}", None, None, rng.choice(categories), None) for n in range(40)
    ]

    def compute_scores(category):
        target_rows = [
            (-1, "Avis", None, None, category, None),
            (99, "Avis", None, None, category, None),
        ]
        scores_df, _ = score_threat(
            frame(schemas.SPECIES_RECORDS, target_rows + other_rows)
        )
        return dict(collect_sorted(scores_df, "scientific_name", "score"))

    threatened = compute_scores("Vulnerable")
    not_threatened = compute_scores("Near Threatened")
    assert threatened["Avis"] == not_threatened["Avis"] and threatened != not_threatened
