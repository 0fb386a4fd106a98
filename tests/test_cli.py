"""Test the CLI and the configuration settings that affect job results."""

from datetime import date

import pytest

from lakeshape.cli import main
from lakeshape.jobs import JOBS
from lakeshape.plans.marts.catalog import mart_offering
from lakeshape.plans.people.careers import covered_duration
from tests.support import assert_rows, read_csv_files


def test_jobs_are_listed_and_described(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["describe", "track_sales_wide"])
    assert "single_file (default False)" in capsys.readouterr().out


def test_job_runs_with_options(spark, awkward_source, lake, tmp_path, capsys):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "export_oa_marts",
            awkward_source,
            "--lake",
            lake,
            "--option",
            'marts=["Person"]',
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output), [("OA.Person", "PersonIdOA", 60, 60)])
    assert [
        len(file) for file in read_csv_files(f"{lake}/process/oa/OA.Person", "|")
    ] == [61]
    main(["manifest", lake])
    assert "OA.Person" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["run", "no_such_job", "x"], ["run", "mart_person", "x", "--option", "typo=1"]],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_sales_deadline_is_configurable_by_program_type(spark, tables, configure):
    configure("spark.lakeshape.salesDeadline.days", "1")
    configure("spark.lakeshape.salesDeadline.daysByProgramType", '{"masters": 10}')
    offering = {"entity": "product", "start_date": date(2016, 10, 20)}
    source = tables(
        crm_program=[{"programid": "p", "programtypeid": "masters"}],
        crm_catalog=[
            offering | {"record_id": "typed", "program_id": "p"},
            offering | {"record_id": "other"},
        ],
    )
    deadlines = mart_offering(spark, source).select("offering_id", "sales_deadline")
    assert_rows(
        deadlines, [("typed", date(2016, 10, 10)), ("other", date(2016, 10, 19))]
    )


def test_ongoing_employment_duration_uses_configured_as_of_date(
    spark, tables, configure
):
    configure("spark.lakeshape.asOf", "2017-01-01")
    job = {
        "record_id": 1,
        "entity": "experience",
        "person_id": 1,
        "statecode": 0,
        "start_date": date(2016, 1, 1),
    }
    assert_rows(
        covered_duration(spark, tables(crm_person_record=[job])),
        [(1, 366, 366 / 365.25)],
    )
