"""Tests that compare approximate and model-based jobs with exact results or held-out labels."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from statistics import mean

import pytest

from lakeshape.plans.ledger.reports import (
    approx_amount_quantiles,
    approx_distinct_profile,
)
from lakeshape.plans.opportunities.win_model import (
    opportunity_win_model,
    score_opportunities,
)
from lakeshape.plans.people import fuzzy
from lakeshape.plans.people.contacts import random_ints
from lakeshape.plans.people.fuzzy import (
    find_best_match_patterns,
    fuzzy_applicant_match,
    fuzzy_match_quality,
)
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.storage import materialize
from tests.support import assert_rows, executed_plan, read_table, collect_records


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    postings = read_table(source, "erp_ledgertrans")
    profile = collect_records(approx_distinct_profile(spark, source))
    assert len(profile) == 10
    for column_stats in profile:
        values = [
            value
            for posting in postings
            if (value := posting[column_stats["column_name"]]) is not None
        ]
        assert (
            column_stats["approx_distinct"] <= column_stats["non_null"] == len(values)
        )
        assert column_stats["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.05
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    amounts_by_company = defaultdict(list)
    for posting in read_table(source, "erp_ledgertrans"):
        if posting["amountmst"] is not None:
            bisect.insort(
                amounts_by_company[posting["dataareaid"].upper()],
                abs(posting["amountmst"]),
            )
    estimates = collect_records(approx_amount_quantiles(spark, source))
    assert {row["company"] for row in estimates} == set(amounts_by_company)
    for row in estimates:
        amounts = amounts_by_company[row["company"]]
        assert (row["postings"], row["max_size"]) == (len(amounts), amounts[-1])
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect.bisect_left(amounts, row[name]) + 1,
                bisect.bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
                for rank in ranks
            )


def test_approx_quantiles_stay_accurate_when_sketches_are_compacted_and_merged(
    spark, tmp_path
):
    count = 1_000_000
    postings_df = spark.range(1, count + 1).selectExpr(
        "'a' AS dataareaid", "CAST(-id AS decimal(18,2)) AS amountmst"
    )
    postings_df.write.parquet(str(tmp_path / "erp_ledgertrans.parquet"))
    (row,) = collect_records(approx_amount_quantiles(spark, str(tmp_path)))
    assert [
        float(row[name]) / count for name in ("p50", "p90", "p99")
    ] == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


def test_random_ints_are_uniform_and_deterministic_per_person(
    spark, sample_source, tables
):
    draws_by_person = {
        row["person_id"]: row["draws"]
        for row in collect_records(random_ints(spark, sample_source))
    }
    counts, repeat_flags = Counter(), []
    for draws in draws_by_person.values():
        counts.update(draws)
        repeat_flags += [a == b for a, b in pairwise(draws)]
    total = 10 * len(draws_by_person)
    assert counts == pytest.approx(
        dict.fromkeys(range(6), total / 6), abs=2 * math.sqrt(total)
    )
    assert sum(repeat_flags) == pytest.approx(
        len(repeat_flags) / 6, abs=2 * math.sqrt(len(repeat_flags))
    )
    person_id = max(draws_by_person)
    assert_rows(
        random_ints(spark, tables(crm_contact=[{"person_id": person_id}])),
        [(person_id, draws_by_person[person_id])],
    )


def test_win_model_beats_win_rate_baseline_on_time_based_holdout(
    spark, sample_source, lake
):
    versions = sorted(
        read_table(sample_source, "crm_opportunity"), key=lambda row: row["modifiedon"]
    )
    latest_records = [
        row
        for row in {row["opportunity_id"]: row for row in versions}.values()
        if row["createdon"]
    ]
    holdout = {
        row["opportunity_id"]: row
        for row in latest_records
        if row["createdon"] >= datetime(2016, 1, 1)
    }

    def get_segment(row):
        return (
            row["initial_contact_category"],
            (row["online_application_progress"] or 0) >= 50,
        )

    outcomes = defaultdict(list)
    for row in latest_records:
        if row["opportunity_id"] not in holdout and row["statecode"] in (1, 2):
            for key in (get_segment(row), "overall"):
                outcomes[key].append(row["statecode"] == 1)
    win_rates = {key: mean(won) for key, won in outcomes.items()}

    scores = collect_records(opportunity_win_model(spark, sample_source, lake))
    assert sorted(row["opportunity_id"] for row in scores) == sorted(holdout)
    closed = [row for row in scores if row["won"] is not None]
    model_brier = mean((row["win_probability"] - row["won"]) ** 2 for row in closed)
    baseline_brier = mean(
        (
            win_rates.get(
                get_segment(holdout[row["opportunity_id"]]), win_rates["overall"]
            )
            - row["won"]
        )
        ** 2
        for row in closed
    )
    assert model_brier <= baseline_brier
    assert_rows(
        Lake.open(spark, lake).tables("reports").table("opportunity_win"),
        [(len(closed), model_brier)],
    )
    assert_rows(
        score_opportunities(spark, sample_source, lake),
        [tuple(row.values()) for row in scores],
    )


def test_win_model_predicts_one_half_with_single_class_training_data(spark, tables):
    def make_opportunity(opportunity_id, year, state):
        timestamp = datetime(year, 1, 1)
        return {
            "opportunity_id": opportunity_id,
            "createdon": timestamp,
            "modifiedon": timestamp,
            "statecode": state,
        }

    source = tables(
        crm_opportunity=[
            make_opportunity(1, 2015, 1),
            make_opportunity(2, 2016, 2),
            make_opportunity(3, 2016, 0),
        ]
    )
    assert_rows(opportunity_win_model(spark, source), [(2, False, 0.5), (3, None, 0.5)])


def test_fuzzy_match_precision_and_recall_on_held_out_links(spark, sample_source):
    (metrics,) = collect_records(fuzzy_match_quality(spark, sample_source))
    assert metrics["held_out"] > 30
    assert metrics["precision"] > 0.9
    assert metrics["recall"] > 0.85


def test_fuzzy_match_tolerates_typos_and_placeholders_without_false_positives(
    spark, tables
):
    # All records are synthetic. A third of the contacts share a placeholder email and a switchboard number.
    rng = random.Random(3)

    def generate_person(index):
        first, last = ("".join(rng.choices("bcdfglmnprstaeiou", k=7)) for _ in range(2))
        use_placeholder = index % 3 == 0
        email = (
            "none@mail.example"
            if use_placeholder
            else f"{first}.{last}{index}@mail.example"
        )
        telephone = f"+999 {0 if use_placeholder else index}"
        return {
            "full_name": f"{first} {last}",
            "email_address": email,
            "telephone": telephone,
        }

    contacts = [generate_person(index) | {"person_id": index} for index in range(300)]
    applicants = []
    for index, contact in enumerate(contacts):
        first, last = contact["full_name"].split()
        changes = [
            {"full_name": f"{first[:2]}{first[3:]} {last}".upper()},
            {"full_name": f"{last}, {first}", "telephone": None},
            {"email_address": f"{first}.{last}@new.example"},
            {"full_name": f"{first} {last[:3]}x{last[4:]}", "email_address": None},
        ]
        enrollment_id = index if index < 200 else None
        applicants.append(
            contact
            | changes[index % 4]
            | {"person_id_oa": index, "enrollment_id": enrollment_id}
        )
    applicants += [
        generate_person(index) | {"person_id_oa": index} for index in range(300, 330)
    ] + [{"person_id_oa": 330}]
    admissions = [
        {"record_id": index, "entity": "admission", "person_id": index}
        for index in range(200)
    ]

    source = tables(
        crm_contact=contacts, oa_applicant=applicants, crm_admission=admissions
    )
    matches_df = fuzzy_applicant_match(spark, source)
    assert_rows(
        matches_df.select("person_id_oa", "person_id"),
        [(n, n if n < 300 else None) for n in range(200, 331)],
    )


def make_people(id_column, *profiles):
    """Build synthetic person records with sequential IDs starting at 0."""
    fields = ("full_name", "email_address", "telephone")
    return [
        {id_column: index, **dict(zip(fields, profile, strict=False))}
        for index, profile in enumerate(profiles)
    ]


def test_fuzzy_match_handles_relatives_shared_names_and_repeated_surnames_without_false_positives(
    spark, tables
):
    household_details = ("quiroz@mail.example", "+999 1")
    other_details = ("other@mail.example", "+999 2")
    contacts = [
        ("Pedro Quiroz", *household_details),
        ("Marta Quiroz", *other_details),
        ("Marta Quiroz", *household_details),
    ]
    contacts += [("Ximena",), ("Ximena Zabala Zabala",), ("Ximena Urrutia Urrutia",)]
    contacts += [("Maria Lopez", "lopez@mail.example", "000")]
    applicants = [
        ("Marta Qiroz", *household_details),
        ("Ximena Urrutia Urutia",),
        ("Wei Zhang", "wei@mail.example", "000"),
    ]
    applicants += [("Marta Quiroz",), ("MariaLopez", "lopez@new.example")]
    source = tables(
        crm_contact=make_people("person_id", *contacts),
        oa_applicant=make_people("person_id_oa", *applicants),
    )
    matches_df = fuzzy_applicant_match(spark, source).select(
        "person_id_oa", "person_id"
    )
    assert_rows(matches_df, [(0, 2), (1, 5), (2, None), (3, None), (4, 6)])


def test_search_key_blocking_finds_same_patterns_as_all_pairs_comparison(spark, tables):
    rng = random.Random(5)

    def generate_profile():
        name = " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 4)))
            for _ in range(rng.randint(0, 3))
        )
        email = f"{rng.choice('uvw')}{rng.randrange(4)}@mail.example"
        return (
            name,
            rng.choice([email, email, None]),
            rng.choice(["0", "0", "1", "2", "3", None]),
        )

    def get_deletion_variants(name):
        return {
            tuple(sorted((name[:n] + name[n + 1 :]).split()))
            for n in range(len(name) + 1)
        } - {()}

    def get_match_pattern(left, right):
        similar = [
            get_deletion_variants(left[0]) & get_deletion_variants(right[0]),
            (left[1] or " ")[0] == (right[1] or " ")[0],
            False,
        ]
        exact = [
            sorted(left[0].split()) == sorted(right[0].split()),
            left[1] == right[1],
            left[2] == right[2],
        ]
        return tuple(
            (
                0
                if not (left[n] and right[n])
                else 2 if exact[n] else 1 if similar[n] else -1
            )
            for n in range(3)
        )

    contacts = [generate_profile() for _ in range(80)]
    applicants = [generate_profile() for _ in range(120)]
    expected = []
    for applicant_id, applicant in enumerate(applicants):
        patterns = [get_match_pattern(applicant, contact) for contact in contacts]
        for pattern in set(patterns):
            if max(pattern) > 0 and not any(
                other != pattern and all(map(int.__ge__, other, pattern))
                for other in patterns
            ):
                expected.append(
                    (
                        applicant_id,
                        *pattern,
                        patterns.index(pattern),
                        patterns.count(pattern) > 1,
                    )
                )
    source = tables(
        crm_contact=make_people("person_id", *contacts),
        oa_applicant=make_people("person_id_oa", *applicants),
    )
    input_dfs = (
        open_tables(spark, source).entity(name) for name in ("applicant", "contact")
    )
    assert_rows(
        find_best_match_patterns(*input_dfs).drop("net_agreement", "outdone"), expected
    )


def test_search_key_joins_are_not_broadcast_even_for_small_tables(spark, sample_source):
    input_dfs = (
        open_tables(spark, sample_source).entity(name)
        for name in ("applicant", "contact")
    )
    joins = [
        line
        for line in executed_plan(find_best_match_patterns(*input_dfs)).splitlines()
        if "Join [search_key" in line
    ]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_fuzzy_match_quality_uses_no_broadcast_joins(spark, tables, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(fuzzy, "materialize", materialize_spy)
    enrollee, prospect = make_people("person_id_oa", ("Marta Qiroz",), ("Wei Zhang",))
    source = tables(
        crm_contact=make_people("person_id", ("Marta Quiroz",), ("Wei Zhang",)),
        crm_admission=[{"entity": "admission", "record_id": 7, "person_id": 0}],
        crm_opportunity=[
            {"opportunity_id": 8, "person_id": 1, "modifiedon": datetime(2020, 1, 1)}
        ],
        oa_applicant=[
            enrollee | {"enrollment_id": 7},
            prospect | {"opportunity_id": 8},
        ],
    )
    metrics_df = fuzzy_match_quality(spark, source, held_out_share=1.0)
    assert_rows(metrics_df, [(2, 2, 2, 1.0, 1.0)])
    joins = [
        line
        for plan in (*plans, executed_plan(metrics_df))
        for line in plan.splitlines()
        if "Join" in line
    ]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_name_with_missing_space_matches_only_same_word_order(spark, tables):
    contacts = make_people("person_id", ("Lopez Maria",), ("Maria Lopez",))
    source = tables(
        crm_contact=contacts,
        oa_applicant=make_people("person_id_oa", ("MariaLopez",), ("Mara Lopez",)),
    )
    input_dfs = (
        open_tables(spark, source).entity(name) for name in ("applicant", "contact")
    )
    assert_rows(
        find_best_match_patterns(*input_dfs).select(
            "person_id_oa", "person_id", "ambiguous"
        ),
        [(0, 1, False), (1, 0, True)],
    )


def test_fuzzy_match_tolerates_typo_at_end_of_very_long_name(spark, tables):
    name = "".join(random.Random(1).choices("abcdñ🎓", k=50_000))
    source = tables(
        crm_contact=[
            {"person_id": 1, "full_name": name + "xyz"},
            {"person_id": 2, "full_name": name + "mno"},
        ],
        oa_applicant=[{"person_id_oa": 1, "full_name": name + "mo"}],
    )
    assert_rows(
        fuzzy_applicant_match(spark, source).select("person_id", "name_match"),
        [(2, "similar")],
    )


@pytest.mark.parametrize("job", [fuzzy_applicant_match, opportunity_win_model])
@pytest.mark.parametrize("tables_fixture", ["awkward_source", "empty_source"])
def test_model_output_keys_are_unique_on_edge_case_and_empty_inputs(
    spark, request, job, tables_fixture
):
    keys = [
        row[0] for row in job(spark, request.getfixturevalue(tables_fixture)).collect()
    ]
    assert len(keys) == len(set(keys))
