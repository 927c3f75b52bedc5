import re

import pytest

from custometry.cli import build_parser, find_jobs, main
from tests.rows import contract, day


def test_parses_arguments_by_parameter_type():
    parse_args = build_parser(find_jobs()).parse_args
    backfill_args = parse_args(
        [
            "feature_snapshot_backfill",
            "in",
            "--freeze-dates",
            "2020-01-01",
            "2021-01-01",
        ]
    )
    assert (backfill_args.freeze_dates, backfill_args.out_dir) == (
        [day("2020-01-01"), day("2021-01-01")],
        None,
    )
    assert parse_args(
        ["document_trace", "in", "--document-ids", "3", "4"]
    ).document_ids == [3, 4]
    assert (
        parse_args(["unpriced_services", "in", "--whole-end-day"]).whole_end_day is True
    )


def test_help_describes_every_job(capsys):
    jobs = find_jobs()
    parser = build_parser(jobs)
    assert all(name in parser.format_help() for name in jobs)
    for name in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert jobs[name].__doc__.split()[0] in capsys.readouterr().out


def test_sort_option_orders_result(extract, capsys):
    data = extract(
        crm_contracts=[contract(customer_id) for customer_id in (42, 41, 43)]
    )
    main(
        ["--sort", "n_families", "--sort", "customer_id:desc", "ownership_matrix", data]
    )
    assert re.findall(r"4\d", capsys.readouterr().out) == ["43", "42", "41"]


def test_result_is_printed_or_saved(spark, extract, tmp_path, capsys):
    job_args = [
        "ownership_matrix",
        extract(crm_contracts=[contract(41, valid_to="2021-01-01")]),
        "--as-of",
        "2020-06-01",
    ]
    main(job_args)
    assert "|41" in capsys.readouterr().out
    main(["--save", f"{tmp_path}/result", *job_args, "--families", "flagship"])
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [(41, 1, 1)]
