"""End-to-end job and CLI tests on a synthetic city with two user preference groups."""

import json
from argparse import ArgumentParser
from datetime import datetime
from unittest.mock import Mock, patch

import pytest
from pyspark.ml.recommendation import ALS

from forkcast import cli
from forkcast.jobs.content import run_content_job
from forkcast.jobs.refresh import load_exports, merge_tables
from forkcast.jobs.serving import score_from_models
from forkcast.models.collaborative import FactorModel
from forkcast.operators import joins
from forkcast.settings import AlsSettings, Market
from forkcast.sources.store import Store
from forkcast.sources.tables import read_table
from tests.support import assert_rows_equal, rows, write_rows

CUSTOM_MARKET = Market(city="Twin Forks", anchor="Bars")


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Write exports where even users prefer wine bars (even IDs) and odd users prefer beer bars."""
    businesses = [
        {
            "business_id": f"b{business_idx:02d}",
            "city": CUSTOM_MARKET.city,
            "review_count": 9,
            "categories": "Bars, Beer" if business_idx % 2 else "Wine, Bars, Wine",
        }
        for business_idx in range(66)
    ]
    businesses.append(
        {**businesses[0], "business_id": "empty", "categories": "Bars, Cider"}
    )
    reviews = [
        {
            "review_id": f"{user_idx}-{business_idx}",
            "user_id": f"u{user_idx:02d}",
            "business_id": f"b{business_idx:02d}",
            "stars": 1 if (user_idx + business_idx) % 2 else 5,
        }
        for user_idx in range(40)
        for business_idx in range(66)
        if (user_idx + business_idx) % 3
    ]
    export_dir = tmp_path_factory.mktemp("exports")
    for name, records in (("businesses", businesses), ("reviews", reviews)):
        (export_dir / name).write_text(
            "\n".join([*map(json.dumps, records), "", "{cut off"])
        )
    return str(export_dir / "businesses"), str(export_dir / "reviews")


def test_cli_runs_content_job(spark, exports, tmp_path, capsys):
    options = {
        "--business-path": exports[0],
        "--review-path": exports[1],
        "--output-dir": tmp_path,
        "--city": CUSTOM_MARKET.city,
        "--anchor": CUSTOM_MARKET.anchor,
    }
    cli.main(
        ["run_content_job", *(f"{flag}={value}" for flag, value in options.items())]
    )
    assert "b54" in capsys.readouterr().out

    store = Store(spark, str(tmp_path))
    top_ten_df = store.read("recommendations").select("user_id", "rank", "business_id")
    assert_rows_equal(top_ten_df, [("u00", n + 1, f"b{6 * n:02d}") for n in range(10)])
    assert_rows_equal(
        store.read("category_mix"), [("u00", "Wine", 22, 1), ("u00", "Beer", 9, 2)]
    )
    signs_df = store.read("profile").selectExpr("category", "sign(weight)")
    assert_rows_equal(signs_df, [("Wine", 1.0), ("Beer", -1.0), ("Cider", 0.0)])
    assert store.read("errors").first().rmse < 0.7
    for table in ("business_quarantine", "review_quarantine"):
        assert rows(store.read(table).select("raw_line")) == [("{cut off",)]


def test_content_job_writes_error_metrics_without_recommendations(
    spark, exports, tmp_path
):
    assert run_content_job(
        spark, *exports, str(tmp_path), Market(city="Nowhere")
    ).isEmpty()
    assert rows(Store(spark, str(tmp_path)).read("errors")) == [(0, None, None)]


def test_refresh_runs_end_to_end_and_scoring_does_not_refit(spark, exports, tmp_path):
    raw_dir, loaded_dir, merged_dir, model_dir, scores_dir = (
        f"{tmp_path}/{name}" for name in "abcde"
    )
    requests = [
        ("u00", "b00"),
        ("u00", "b03"),
        ("u00", "b06"),
        ("stranger", "b00"),
        (None, None),
    ]
    tombstone = {"change_id": 1, "changed_at": datetime(2025, 1, 1), "is_deleted": True}
    tables = {
        "businesses": [{"business_id": "b00", "city": "Replaced by the export"}],
        "reviews": [{"review_id": "old", "text": "Kept"}] * 2,
        "business_changes": [{**tombstone, "business_id": "b06"}],
        "review_changes": [{**tombstone, "review_id": "0-1"}],
        "score_requests": [
            {"request_id": n, "user_id": user_id, "business_id": business_id}
            for n, (user_id, business_id) in enumerate(requests)
        ],
    }
    for table, records in tables.items():
        write_rows(raw_dir, table, records)

    load_exports(spark, *exports, loaded_dir)
    merge_tables(spark, raw_dir, loaded_dir, merged_dir)
    reviews_df = read_table(spark, merged_dir, "reviews")
    assert rows(
        reviews_df.filter("review_id IN ('old', '0-1', '0-2')").select(
            "review_id", "text"
        )
    ) == [
        ("0-2", None),
        ("old", "Kept"),
    ]
    options = "--anchor Bars --factors 4 --reg 0.05 --iterations 6 --held-out-percent 10".split()
    dir_options = ["--data-dir", merged_dir, "--model-dir", model_dir]
    cli.main(["fit_models", *dir_options, "--city", CUSTOM_MARKET.city, *options])
    assert FactorModel.load(Store(spark, model_dir)).settings == AlsSettings(4, 0.05, 6)

    with patch.object(ALS, "fit", side_effect=AssertionError):
        score_from_models(
            spark, model_dir, f"{raw_dir}/score_requests.parquet", scores_dir
        )
    scores_df = spark.read.parquet(scores_dir).selectExpr(
        "request_id", "sign(content_prediction - 3)", "sign(als_prediction - 3)"
    )
    assert_rows_equal(
        scores_df,
        [(0, 1.0, 1.0), (1, -1.0, -1.0), *((n, None, None) for n in (2, 3, 4))],
    )


def test_cli_expands_hyperparameters_into_full_grid():
    captured_args = []

    def fake_command(spark, data_dir, market, grid, training_percents):
        captured_args.extend([market.split_seed, grid, training_percents])
        return Mock()

    options = "--data-dir x --factors 2 3 --reg 1 --split-seed 7 --training-percents 5"
    args = cli.build_parser().parse_args(["als_learning_curve", *options.split()])
    args.command = fake_command
    with (
        patch.object(ArgumentParser, "parse_args", return_value=args),
        patch.object(cli, "build_session"),
    ):
        cli.main()
    assert captured_args == [7, [AlsSettings(2, 1.0), AlsSettings(3, 1.0)], [5]]


def test_cli_runs_query_and_saves_result(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "category_idf",
            "--data-dir",
            data_dir,
            "--city",
            "Hamlet",
            "--save-result",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).drop("idf"), [("Soup", 2, 2), ("Pie", 1, 2)]
    )


def test_cli_help_lists_all_commands():
    help_text = cli.build_parser().format_help()
    assert all(query.__name__ in help_text for query in cli.get_table_queries())


def test_merge_does_not_recompute_rows_for_skew_detection(
    spark, tmp_path, cluster_scale
):
    raw_dir, loaded_dir, merged_dir = (
        str(tmp_path / name) for name in ("raw", "loaded", "merged")
    )
    tombstone = {"change_id": 1, "changed_at": datetime(2025, 1, 1), "is_deleted": True}
    write_rows(
        raw_dir, "reviews", [{"review_id": key, "text": "Raw"} for key in "abc"] * 100
    )
    write_rows(loaded_dir, "reviews", [{"review_id": "b", "text": "Loaded"}])
    write_rows(raw_dir, "review_changes", [{**tombstone, "review_id": "c"}])
    write_rows(raw_dir, "businesses", [{"business_id": "closed"}])
    write_rows(loaded_dir, "businesses", [{"business_id": "opened"}])
    write_rows(raw_dir, "business_changes", [{**tombstone, "business_id": "closed"}])
    with patch.object(joins, "HeavyKeys", side_effect=AssertionError):
        catalog_df = merge_tables(spark, raw_dir, loaded_dir, merged_dir)
    assert_rows_equal(catalog_df.select("business_id"), [("opened",)])
    reviews_df = read_table(spark, merged_dir, "reviews").select("review_id", "text")
    assert_rows_equal(reviews_df, [("a", "Raw"), ("b", "Loaded")])
