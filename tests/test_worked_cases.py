"""Test business rules on small datasets with hand-calculated expected results. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

from lakeshape import jobs
from tests.support import assert_rows, collect_records


def crm_row(entity, record_id, **values):
    """Build a CRM entity row that is active by default."""
    return {"entity": entity, "record_id": record_id, "statecode": 0, **values}


def store_row(entity, row_id, **values):
    return {"entity": entity, "row_id": row_id, **values}


def stringmap_row(attribute, code, value, language=1033):
    return {
        "stringmapid": f"{attribute}-{code}-{language}",
        "objecttypecode": "program",
        "attributename": attribute,
        "attributevalue": code,
        "value": value,
        "langid": language,
    }


PEOPLE = [{"person_id": 1, "statecode": 0}, {"person_id": 2, "statecode": 0}]


def test_program_names_use_fallbacks_but_short_name_never_uses_long_name(spark, tables):
    programs = [
        {"programid": "a", "shortname": "S", "name": " C "},
        {"programid": "b", "longname": "L", "name": "C"},
        {"programid": "c", "longname": "", "name": " C "},
    ]
    names_df = jobs.program_dimension(spark, tables(crm_program=programs)).select(
        "program_id", "long_name", "short_name"
    )
    assert_rows(names_df, [("a", "S", "S"), ("b", "L", "C"), ("c", "C", "C")])


def test_program_defaults_are_applied_before_trimming(spark, tables):
    values = [
        (None, 0, None),
        ("  ", -1, "gone"),
        ("\tMadrid\t", 1_000_000, "g"),
        ("", 1_000_001, ""),
    ]
    programs = [
        {
            "programid": str(n),
            "location_displayname": location,
            "corporateprogramid": corporate_id,
            "agrupationid": group_id,
        }
        for n, (location, corporate_id, group_id) in enumerate(values)
    ]
    source = tables(
        crm_program=programs, crm_catalog=[crm_row("agrupation", "g", name="Group")]
    )
    unknown_group_id = "4F4C54C3-4A70-4588-8F11-C5E919A9CE75"
    dimension_df = jobs.program_dimension(spark, source)
    assert_rows(
        dimension_df.select(
            "location", "corporate_program_id", "program_group_id", "program_group"
        ),
        [("N/A", None, unknown_group_id, "N/A")] * 2
        + [("", -1, "gone", "N/A"), ("Madrid", 1_000_000, "g", "Group")],
    )


def test_program_codes_are_decoded_by_attribute_and_language(spark, tables):
    source = tables(
        crm_program=[
            {"programid": "a", "untrueprogram": 1, "programtype": 1},
            {"programid": "b"},
        ],
        crm_stringmap=[
            stringmap_row("untrueprogram", 1, "Yes"),
            stringmap_row("untrueprogram", 1, "Sí", language=3082),
            stringmap_row("programtype", 1, "Core"),
        ],
    )
    columns = ("is_untrue_program", "plus_system_program_type")
    assert_rows(
        jobs.program_dimension(spark, source).select(*columns),
        [("Yes", "Core"), ("No", None)],
    )
    assert_rows(
        jobs.program_dimension(spark, source, language=3082).select(*columns),
        [("Sí", None), ("No", None)],
    )


def test_person_mart_merges_overlapping_experience_and_excludes_home_country(
    spark, tables
):
    def experience_row(record_id, start_year, end_year, country):
        period = {
            "start_date": date(start_year, 1, 1),
            "end_date": date(end_year, 1, 1),
        }
        return crm_row("experience", record_id, person_id=1, country=country, **period)

    records = [
        experience_row(1, 2010, 2012, "FR"),
        experience_row(2, 2011, 2013, "US"),
        experience_row(3, 2015, 2016, None),
    ]
    records += [
        crm_row("training", 4, person_id=1, country="ES"),
        crm_row("training", 5, person_id=1, country=" fr"),
    ]
    people_df = jobs.mart_person(
        spark, tables(crm_contact=PEOPLE, crm_person_record=records)
    )
    assert_rows(
        people_df.select("person_id", "total_years_experience", "visited_countries"),
        [(1, 4.0, 2), (2, None, 0)],
    )


def test_fourth_approved_fellowship_has_no_column_but_counts_toward_total(
    spark, tables
):
    fellowships = [
        crm_row(
            "fellowship",
            10 + n,
            parent_id=2,
            name=f"f{n}",
            amount=Decimal(100 * n),
            createdon=datetime(2016, n, 1),
        )
        | {"status": "Approved" if n < 5 else "Pending"}
        for n in range(1, 6)
    ]
    parent_rows = [
        crm_row("admission", 1, person_id=1),
        crm_row("grant", 2, parent_id=1, status="Granted"),
    ]
    source = tables(crm_contact=PEOPLE, crm_admission=parent_rows + fellowships)
    aid_df = jobs.mart_financial_aid(spark, source)
    assert_rows(
        aid_df.select("fellowship1", "fellowship2", "fellowship3", "amount_granted"),
        [("f4", "f3", "f2", 1000)],
    )
    assert_rows(
        jobs.fellowship_overflow_audit(spark, source), [(2, "Granted", 5, 1, 100)]
    )


def test_transitive_duplicate_contacts_merge_using_latest_values(spark, tables):
    contacts = [
        {
            "person_id": 1,
            "statecode": 0,
            "full_name": "A. Ruiz",
            "email_address": "ana@mail.example",
        },
        {
            "person_id": 2,
            "full_name": " Ana Ruiz",
            "email_address": "ANA@mail.example",
            "telephone": "+999 1",
        },
        {"person_id": 3, "full_name": " ", "telephone": "(999) 1"},
    ]
    source = tables(
        crm_contact=[
            row | {"modifiedon": datetime(2016, row["person_id"], 1)}
            for row in contacts
        ]
    )
    merged_df = jobs.merged_contacts(
        spark, source, fields=["full_name", "telephone"]
    ).drop("first_created")
    assert_rows(merged_df, [(1, 3, True, "Ana Ruiz", "(999) 1")])


def test_letter_with_blank_name_sets_recommended_flag_with_null_recommenders(
    spark, tables
):
    letter_lists = [
        [{"name": " "}],
        [None],
        [{"name": " Ana ", "place": "Lima"}, {}, {"name": "Bo", "job_title": "Dean"}],
    ]
    source = tables(
        oa_applicant=[
            {"person_id_oa": n, "letters": letters}
            for n, letters in enumerate(letter_lists)
        ]
    )
    assert_rows(
        jobs.mart_oa_person(spark, source).select("recommended_oa", "recommenders_oa"),
        [(True, None), (False, None), (True, "Ana, Lima; Bo, Dean")],
    )


def test_json_serialization_distinguishes_empty_and_null_letters(spark, tables):
    serialized_df = jobs.nested_to_text(
        spark, tables(oa_applicant=[{"person_id_oa": 1, "letters": [{}, None]}])
    )
    assert_rows(
        serialized_df,
        [
            (
                1,
                "[{},null]",
                [dict.fromkeys(["num", "name", "job_title", "place"]), None],
            )
        ],
    )


def test_accounts_are_deduplicated_ignoring_company_case(spark, tables):
    accounts = [
        {
            "dataareaid": company,
            "accountnum": account_num,
            "accountpltype": account_type,
        }
        for company, account_num, account_type in [
            ("es", "01", 1),
            ("ES", "01", 1),
            ("es", "02", 99),
        ]
    ]
    dimension_df = jobs.ledger_accounts(spark, tables(erp_ledgertable=accounts))
    assert_rows(dimension_df, [("ES", "01", None, "Revenue"), ("ES", "02", None, None)])


def test_voucher_check_counts_each_posting_once_despite_missing_values(spark, tables):
    postings = [
        ("a", "sound", "1", Decimal(5)),
        ("A", "sound", "1", Decimal(-5)),
        ("a", "twice", "1", Decimal(2)),
        ("a", "twice", "1", Decimal(2)),
        ("a", "", "1", None),
        ("a", "", None, None),
        ("a", None, "9", Decimal(1)),
        ("b", "sound", "1", Decimal(3)),
        ("b", "sound", "1", Decimal(-3)),
        (None, "sound", "1", Decimal(0)),
    ]
    fields = ("dataareaid", "voucher", "accountnum", "amountmst")
    accounts = [("a", "1"), ("A", "1"), ("a", None), (None, "1")]
    source = tables(
        erp_ledgertrans=[
            dict(zip(fields, posting, strict=True), recid=1) for posting in postings
        ],
        erp_ledgertable=[
            {"dataareaid": company, "accountnum": account_num}
            for company, account_num in accounts
        ],
    )
    expected = [
        ("A", "twice", 2, 4, 0, 0),
        ("A", "", 2, 0, 2, 1),
        ("B", "sound", 2, 0, 0, 2),
    ]
    assert_rows(
        jobs.ledger_voucher_check(spark, source),
        [*expected, (None, "sound", 1, 0, 0, 1)],
    )


STORE_ROWS = [
    store_row("artists", 1, name="ac/dc "),
    store_row("albums", 5, name=" live", artist_id=1),
    store_row("tracks", 7, album_id=5, unit_price=1.0),
    store_row("tracks", 3, album_id=5, unit_price=2.0),
    store_row("tracks", 9, album_id=8, unit_price=3.0),
    store_row("customers", 1, first_name="ana", last_name="o'neil"),
    store_row("invoices", 1, customer_id=1),
    store_row("invoices", 2, customer_id=1),
    store_row("invoice_items", 1, invoice_id=1, track_id=7, unit_price=0.5, quantity=1),
    store_row("invoice_items", 2, invoice_id=2, track_id=3, unit_price=1.5, quantity=2),
]


def test_tracks_are_numbered_per_album_and_unsold_tracks_appear_once(spark, tables):
    source = tables(store_dump=STORE_ROWS * 2)
    assert_rows(
        jobs.track_sales_wide(spark, source).drop(
            "nombre_cancion", "genero_musical", "tipo_medio"
        ),
        [
            (3, "LIVE", 1, "Ac/Dc", "Ana O'Neil", "N/A", 2, 2, 2.0, 2),
            (7, "LIVE", 2, "Ac/Dc", "Ana O'Neil", "N/A", 1, 1, 1.0, 1),
            (9, None, 1, None, None, "N/A", None, None, 3.0, None),
        ],
    )
    price_paid_df = jobs.track_sales_wide(spark, source, price_paid=True).select(
        "id_cancion", "precio_unitario"
    )
    assert_rows(price_paid_df, [(3, 1.5), (7, 0.5), (9, None)])


def test_invoice_items_join_to_buyers_by_invoice_id(spark, tables):
    buyer = {"name": "ANA O'NEIL", "company": "N/A"}
    expected = {
        3: [buyer | {"unit_price": 1.5, "quantity": 2}],
        7: [buyer | {"unit_price": 0.5, "quantity": 1}],
        9: None,
    }
    assert_rows(
        jobs.track_buyers_nested(spark, tables(store_dump=STORE_ROWS)).select(
            "track_id", "users"
        ),
        expected.items(),
    )


def test_concatenated_buyer_pages_match_buyer_lists_for_existing_tracks(spark, tables):
    items = [
        store_row(
            "invoice_items", n, track_id=1 if n < 5 else 99, invoice_id=-n, quantity=n
        )
        for n in range(7)
    ]
    source = tables(store_dump=[store_row("tracks", 1), *items, items[0]])
    pages = collect_records(
        jobs.track_buyer_pages(spark, source, page_size=2).orderBy("page_no")
    )
    quantities = [
        (page["track_id"], [user["quantity"] for user in page["users"]])
        for page in pages
    ]
    assert quantities == [(1, [4, 3]), (1, [2, 1]), (1, [0])]
    all_buyers = [user for page in pages for user in page["users"]]
    assert_rows(
        jobs.track_buyers_nested(spark, source).select("track_id", "users"),
        [(1, all_buyers)],
    )


def test_overflow_audit_includes_only_financial_aid_in_mart(spark, tables):
    rows = [crm_row("admission", 1, person_id=1), crm_row("admission", 2, person_id=99)]
    for admission_id in (1, 2, 3):
        approved_fields = {"parent_id": 10 * admission_id, "status": "Approved"}
        rows += [
            crm_row(
                "fellowship",
                100 * admission_id + n,
                amount=Decimal(n),
                **approved_fields,
            )
            for n in range(1, 5)
        ]
        rows.append(
            crm_row(
                "grant", 10 * admission_id, parent_id=admission_id, status="Granted"
            )
        )
    source = tables(crm_contact=PEOPLE, crm_admission=rows)
    assert_rows(
        jobs.fellowship_overflow_audit(spark, source),
        [(10, "Granted", 4, 1, Decimal(4))],
    )
    assert_rows(
        jobs.mart_financial_aid(spark, source).select("financial_aid_id"), [(10,)]
    )


def test_newer_placeholders_do_not_overwrite_valid_values(spark, tables):
    fields = ("full_name", "email_address", "telephone", "home_country", "mkt_city")
    older = dict(
        zip(
            fields, ("Ana Paz", "ana@mail.example", "+999 1", "ES", "Lugo"), strict=True
        )
    )
    newer = dict(
        zip(fields, (" N/A ", "none@mail.example", "999-1", "NA", "NA"), strict=True)
    )
    contacts = [
        older | {"person_id": 1},
        newer | {"person_id": 2, "modifiedon": datetime(2017, 1, 1)},
    ]
    contacts += [
        {"person_id": n, "email_address": "none@mail.example", "mkt_city": "NULL"}
        for n in range(3, 13)
    ]
    merged_df = (
        jobs.merged_contacts(spark, tables(crm_contact=contacts))
        .filter("cluster_id <= 3")
        .select(*fields)
    )
    unmatched_contact = (None, "none@mail.example", None, None, None)
    assert_rows(
        merged_df,
        [("Ana Paz", "ana@mail.example", "999-1", "NA", "Lugo"), unmatched_contact],
    )


def test_person_overview_joins_do_not_fan_out(spark, tables):
    attendance_fields = {
        "person_id": 1,
        "event_id": "e",
        "status": "Confirmed attendance",
    }
    source = tables(
        crm_contact=PEOPLE,
        crm_catalog=[crm_row("event", "e")],
        crm_person_record=[
            crm_row("registration", n, **attendance_fields) for n in (1, 2)
        ],
        crm_opportunity=[
            {
                "opportunity_id": opportunity_id,
                "person_id": 1,
                "statecode": state,
                "modifiedon": datetime(year, 1, 1),
            }
            for opportunity_id, state, year in [
                (1, 0, 2015),
                (1, 1, 2016),
                (2, 2, 2016),
            ]
        ],
        crm_admission=[
            crm_row("admission", 1, person_id=1),
            crm_row("admission", 2, person_id=1, statecode=1),
            crm_row("grant", 3, parent_id=2, status="Granted"),
            *(
                crm_row(
                    "fellowship", n, parent_id=3, status="Approved", amount=Decimal(n)
                )
                for n in (4, 5)
            ),
        ],
        oa_applicant=[
            {"person_id_oa": n, "application_num": n or None, "opportunity_id": 2}
            for n in range(4)
        ],
    )
    assert_rows(
        jobs.person_overview(spark, source),
        [(1, 1, 2, 1, 3, 1, Decimal(9)), (2, 0, 0, 0, 0, 0, Decimal(0))],
    )
