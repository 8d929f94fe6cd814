"""Test the category, quota and interest dimension tables."""

import json
from collections import Counter

import pytest

from tests.building import read_csv_rows, create_df, write_table
from tests.comparing import assert_matches_sql, assert_same_rows
from viewtrail import schemas
from viewtrail.cleaning.audits import find_quota_violations
from viewtrail.dimensions import categories, interests, queries, quotas, sql


def make_category_list_json(*titles: str) -> str:
    return json.dumps(
        {"items": [{"snippet": {"title": title}} for title in titles]}, indent=2
    )


def test_category_parsing_skips_malformed_json(spark):
    # Synthetic documents, deliberately corrupted for this test.
    documents = [
        make_category_list_json("Trailing") + " and more",
        make_category_list_json("Closed twice") + "}",
        make_category_list_json("Single").replace('"', "'"),
        make_category_list_json("Cut")[:-1],
        '{"items": [3, {"snippet": "odd"}, null, {"snippet": {"title": "Kept"}}]}',
    ]
    titles = categories.parse_category_titles(
        create_df(spark, enumerate(documents), schemas.DOCUMENT)
    )
    assert_same_rows(titles, [("Kept",)])


def test_category_build_reads_files_and_reports_code_collisions(
    spark, tmp_path, caplog
):
    (tmp_path / "list.json").write_text(
        make_category_list_json("Musicals", "Shorts", "éclair", "Music", "Fußball")
    )
    audiences = write_table(
        tmp_path / "audiences.parquet", [("Music", 25, 5.0)], schemas.CATEGORY
    )

    categories.run_category_build(
        spark, str(tmp_path / "list.json"), audiences, str(tmp_path)
    )

    assert read_csv_rows(tmp_path / "categories") == [
        ["category", "cat_code", "code_clash", "target_age", "sd"],
        ["Fußball", "FUSSB", "false", "", ""],
        ["Music", "MUSI", "true", "25", "5.0"],
        ["Musicals", "MUSI", "true", "", ""],
        ["éclair", "ÉCLA", "false", "", ""],
    ]
    assert (
        len(read_csv_rows(tmp_path / "category_code_clashes")) == 3
        and "share a code" in caplog.text
    )


def test_split_by_shares_is_exact(spark):
    totals = (180, 0, 2**31 - 1)
    requested_views = create_df(
        spark, enumerate(totals), "user_id long, views_req_for_user int"
    )
    split = quotas.split_by_shares(requested_views).select(
        "views_from_low", "views_from_mid"
    )
    assert_same_rows(split, [(n * 5 // 100, n * 35 // 100) for n in totals])
    with pytest.raises(ValueError):
        quotas.split_by_shares(requested_views, 0.7, 0.4)


def test_quota_build_refuses_to_overwrite_input(spark, tmp_path):
    source = write_table(
        tmp_path / "quotas" / "old.parquet", [(1, 9, 0, 3, 6)], schemas.QUOTA
    )
    with pytest.raises(ValueError, match="would replace the input"):
        quotas.run_quota_build(spark, source, source, str(tmp_path))
    assert (tmp_path / "quotas" / "old.parquet").exists()


def test_sampled_quotas_vary_and_pass_validation(spark, medium_site):
    sampled = queries.draw_user_quotas(spark, medium_site)
    assert find_quota_violations(sampled.select("user_id"), sampled).isEmpty()
    assert (
        sampled.filter("views_req_for_user = 100")
        .select("views_from_mid")
        .distinct()
        .count()
        > 5
    )


def test_interests_are_sampled_from_expected_candidates(spark, odd_site):
    assigned = queries.assign_user_interest(spark, odd_site)
    assert_matches_sql(
        assigned.drop("assigned_interest"), odd_site, sql.INTEREST_CANDIDATES
    )
    assert all(
        row.assigned_interest in row.candidates.split("|") for row in assigned.collect()
    )
    assert_same_rows(assigned, queries.assign_user_interest(spark, odd_site))


def test_interest_candidates_are_sampled_uniformly(spark):
    users = create_df(
        spark, ((user_id, 30) for user_id in range(3_000)), "user_id long, age int"
    )
    category_rows = [
        ("A", 30, 5.0),
        ("B", 21, 5.0),
        ("C", 39, 5.0),
        ("On the edge", 40, 5.0),
    ]
    assigned = interests.assign_interests(
        users, create_df(spark, category_rows, schemas.CATEGORY)
    )
    counts = Counter(row.assigned_interest for row in assigned.collect())
    assert set(counts) == {"A", "B", "C"} and all(
        900 < n < 1_100 for n in counts.values()
    )
