from datetime import timedelta

import pandas as pd
import pytest

from custometry.execution import create_local_df
from custometry.operators.contingency import (
    compute_cluster_stability,
    compute_pairwise_chi_square,
)
from custometry.plans import statuses
from custometry.sources.publishing import get_latest_publication
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.rows import day

START = day("2020-01-01")
STATUS_CODEBOOK = [
    {"code": code, "book": "status_type", "code_value": "Hold"}
    for code in ("S1", "S2", "S3", "S4")
]


def status(type_id, duration_days, role="a", team="t"):
    validity = {
        "valid_from": START,
        "valid_to": None if duration_days is None else START + timedelta(duration_days),
    }
    return {
        "status_type_id": type_id,
        "applied_by_role": role,
        "team": team,
        **validity,
    }


def test_type_profile_interpolates_quantiles_and_gives_ties_same_cumulative_share(
    spark, extract
):
    records = [
        status("S1", 1, "b"),
        status("S1", 2, "a"),
        status("S1", 10, "c"),
        status("S2", 365),
        status("S3", None),
    ]
    assert_rows_equal(
        statuses.status_type_profile(
            spark, extract(codebooks=STATUS_CODEBOOK, account_statuses=records)
        ).drop("status_type_name"),
        [
            ("S1", 3, "a", 2.0, 8.4, 60.0, 60.0, "short_hold"),
            ("S2", 1, "a", 365.0, 365.0, 20.0, 100.0, "reservation"),
            ("S3", 1, "a", 2343.0, 2343.0, 20.0, 100.0, "long_term_assignment"),
        ],
    )


def test_codebook_redesign_assigns_one_class_per_record_and_reports_unmapped(
    spark, extract, tmp_path
):
    records = [
        status("S1", 30),
        status("S1", 31),
        status("S2", 5, team=None),
        status("unknown", 5),
        status(None, 5),
    ]
    statuses.codebook_redesign(
        spark,
        extract(codebooks=STATUS_CODEBOOK, account_statuses=records),
        out_dir=str(tmp_path),
    )
    publication = get_latest_publication(spark, f"{tmp_path}/codebook_redesign")
    assert_rows_equal(
        publication.read("records").groupBy("new_class").count(),
        [("a/t/reservation", 2), ("UNMAPPED", 3)],
    )
    assert publication.manifest["notes"] == {"unmapped_types": 5, "unmapped_records": 3}


def test_duration_tertile_upper_bounds_are_inclusive(spark, extract):
    data_dir = extract(
        account_statuses=[status("S1", days) for days in (-5, 10, 20, 1000)]
    )
    tiers_df = statuses.status_duration_tertiles(spark, data_dir).select(
        "tier", "upper_cut", "record_count"
    )
    assert_rows_equal(tiers_df, [(1, 10.0, 2), (2, 20.0, 1), (3, None, 1)])


def test_dormant_types_are_consistent_with_usage_concentration(spark, extract):
    start_dates = [
        *[("S1", "2024-06-01")] * 7,
        ("S2", "2024-05-31"),
        ("S3", "2026-06-15"),
        ("S4", None),
        ("unknown", None),
    ]
    data_dir = extract(
        codebooks=[*STATUS_CODEBOOK, {"code": "S5", "book": "status_type"}],
        account_statuses=[
            {"status_type_id": type_id, "valid_from": start}
            for type_id, start in start_dates
        ],
    )
    assert_rows_equal(
        statuses.status_usage_concentration(spark, data_dir), [(5, 10, 1, 2, 0.56, 2)]
    )
    assert_rows_equal(
        statuses.dormant_status_types(spark, data_dir).drop("status_type_name"),
        [
            ("S2", day("2024-05-31"), 1, 731),
            ("S4", None, 1, None),
            ("S5", None, 0, None),
        ],
    )


def test_dimension_independence_drops_nulls_pairwise(spark, extract):
    records = [
        *(status("S1", 1, name, name) for name in "aabb"),
        status("S1", 1, None, "c"),
    ]
    results = statuses.status_dimension_independence(
        spark, extract(account_statuses=records)
    ).collect()
    stats_by_pair = {row[:2]: row[2:] for row in results}
    assert stats_by_pair.pop(("applied_by_role", "team")) == pytest.approx(
        (4, 1, 4.0, 1.0)
    )
    assert list(stats_by_pair.values()) == [(0, 0, None, None)] * 9


def test_type_changes_class_when_median_duration_exceeds_thirty_days(spark, extract):
    role_by_type = {"S1": "a", "S2": "a", "S3": None, "S4": None}
    early_records = [
        status(type_id, 30, role) for type_id, role in role_by_type.items()
    ]
    late_records = [
        record | {"valid_from": "2023-01-01", "valid_to": end}
        for record, end in zip(
            early_records, ["2023-01-31", "2023-01-31", "2023-01-31", "2023-02-01"]
        )
    ]
    data_dir = extract(
        codebooks=STATUS_CODEBOOK,
        account_statuses=[
            *early_records,
            *late_records,
            {"status_type_id": "S3", "applied_by_role": "a"},
        ],
    )
    assert_rows_equal(
        statuses.status_class_stability(spark, data_dir), [(4, 2, 3, 1, 4 / 7)]
    )


def test_chi_square_includes_empty_cells(spark):
    rows = [(x, x, y, "same") for x in "pq" for y in "rs"] * 5
    chi_square_df = compute_pairwise_chi_square(
        create_local_df(spark, rows, "a string, b string, c string, d string"), "abcd"
    )
    assert_rows_equal(
        chi_square_df.filter("dimension_a = 'a'").drop("dimension_a"),
        [("b", 20, 1, 20.0, 1.0), ("c", 20, 1, 0.0, 0.0), ("d", 20, 0, None, None)],
    )


@pytest.mark.parametrize(
    ("before", "after", "index"),
    [("aabb", "xxyy", 1.0), ("aabb", "aabc", 4 / 7), ("ab", "ab", None)],
)
def test_adjusted_rand_index(spark, before, after, index):
    labels_df = create_local_df(
        spark, zip(before, after), "before string, after string"
    )
    assert_rows_equal(
        compute_cluster_stability(labels_df, "before", "after").select("adjusted_rand"),
        [(index,)],
    )


def test_behaviour_k_means_converges_and_is_deterministic(
    spark, strained, hostile, tmp_path
):
    clusters_df = statuses.status_behaviour_clusters(
        spark, hostile, out_dir=str(tmp_path)
    )
    clusters_pdf = clusters_df.toPandas().set_index("status_type_id").sort_index()
    known_types_sql = "from account_statuses semi join codebooks on book = 'status_type' and code = status_type_id"
    records_pdf = (
        run_sql(hostile, known_types_sql)
        .df()
        .set_index("status_type_id")[list(statuses.BEHAVIOUR_DIMENSIONS)]
    )
    assert (
        clusters_pdf.record_count.to_dict()
        == records_pdf.groupby(level=0).size().to_dict()
    )
    assert set(clusters_pdf.cluster_id) == set(range(7))

    features_pdf = pd.get_dummies(records_pdf, dummy_na=True).groupby(level=0).mean()
    assigned_distances, nearest_distances = brute_force.distances_to_centroids(
        features_pdf, clusters_pdf.cluster_id
    )
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert assigned_distances == pytest.approx(nearest_distances, abs=1e-6)
    assert_rows_equal(
        statuses.status_behaviour_clusters(strained, hostile), clusters_df.collect()
    )
    profiles_df = get_latest_publication(spark, f"{tmp_path}/status_clusters").read(
        "profiles"
    )
    assert_rows_equal(
        profiles_df.groupBy("cluster_id").sum("mean_share"),
        [(cluster, 4.0) for cluster in range(7)],
    )


@pytest.mark.parametrize("kinds", [3, 8])
def test_types_with_identical_features_share_cluster_and_no_cluster_is_empty(
    spark, extract, kinds
):
    codebook = [
        {"code": f"{prefix}{kind}", "book": "status_type"}
        for prefix in "ST"
        for kind in range(kinds)
    ]
    records = [
        status(f"{prefix}{kind}", 1, role=str(kind))
        for prefix in "STT"
        for kind in range(kinds)
    ]
    clusters_df = statuses.status_behaviour_clusters(
        spark, extract(codebooks=codebook, account_statuses=records)
    )
    cluster_by_type = dict(clusters_df.select("status_type_id", "cluster_id").collect())
    assert all(
        cluster_by_type[f"S{kind}"] == cluster_by_type[f"T{kind}"]
        for kind in range(kinds)
    )
    assert set(cluster_by_type.values()) == set(range(min(kinds, 7)))
