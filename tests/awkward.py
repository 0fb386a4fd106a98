"""Generate edge-case source tables that satisfy only their key constraints. All data is synthetic.

Values come from small pools so that join matches, ties and duplicates are frequent. Non-key columns are often
null, and the data is skewed: the first value of each pool accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeshape.sources.schemas import TABLES, TableSchema
from tests.landed import generate_edge_case_files

EDGE_CASE_TEXTS = [
    "plain",
    "",
    " ",
    "\t\xa0\n",
    " padded\N{EM SPACE}",
    "N/A",
    "NULL",
    "a;b|c",
    '"quoted" | \\',
    "||",
    "two\r\nlines\n\r",
    "#hash\0",
    "o'neil ac/dc 2nd",
    "ÁNGEL ñu",
    "Жора 岚abc 🎓",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "Hello, el,, x ,",
    "long " * 900,
]

_IDS = [1, *range(-1, 28), 10**15]
_GUIDS = [f"id{number}" for number in range(45)] + [""]
_DAYS = [
    date(2015, 12, 20) + timedelta(days)
    for days in (0, 1, 11, 12, 13, 40, 101, 102, 103, 468, 500, -400, -3000)
]
_TIMES = [
    datetime(day.year, day.month, day.day) + timedelta(microseconds=n)
    for day in _DAYS
    for n in (0, -1, 1)
]

_VALUES_BY_COLUMN = {
    "statecode": [0, 0, 0, 0, 0, 1, 2, 7],
    "status": [
        "Approved",
        "Approved",
        "Granted",
        "Granted",
        "Confirmed attendance",
        "approved",
        "Pending",
        "",
    ],
    "kind": ["Score", "Multiscore", "Literal", "score", ""],
    "detail": ["7", " -7.50\n", "7,5", "1e2", ".5", "+3", "12\n13", "B+", " ", ""],
    "country": ["ES", "es ", "FR", "\xa0fr", "US", "dé", " ", ""],
    "email_address": ["none@mail.example", " ", ""]
    + [f"{pad}u{n}@mail.example" for n in range(9) for pad in " \t"],
    "telephone": ["", "n/a", "N/A"]
    + [fmt.format(n) for n in range(9) for fmt in ("+999 {}", "(999)-{}")],
    "years_of_experience": "12.0| 012\xa0|12.5|-0|1e2|1e15|1e999|5.|NaN|7,5|1d| |".split(
        "|"
    ),
    "dataareaid": ["abc", "ABC", "dñl", "DÑL", "o'x", " abc"],
    "accountnum": ["0010", "10", "20", "30", " 30", ""],
    "voucher": ["V1", "V2", "v1", "V3", "V4", ""],
    "corporateprogramid": [0, -1, 1_000_000, 1_000_001, 5],
    "interests": ["Finance", "finance", "Law", ""],
    "languages.name": ["English", "French", "Spanish", "english", "German", ""],
    "level_number": [5, 1, 2, 3],
    "crm_catalog.name": [
        "OCT-2016",
        " ene-2017\n",
        "DIC-2015",
        "AGO-2014",
        "MAR-2017",
        "XXX-2016",
        "OCT-16",
        "",
        "S",
    ],
    "parent_id": list(range(24)),
}

_VALUES_BY_TYPE = {
    LongType(): _IDS,
    IntegerType(): [0, 1, 2, 10, 11, -1, 50],
    DoubleType(): [0.99, 1.5, -2.0, 1e-9, 1e20],
    BooleanType(): [True, False],
    DateType(): [*_DAYS, date(1900, 1, 1), date(2099, 12, 31)],
    TimestampNTZType(): _TIMES,
    DecimalType(18, 2): [
        Decimal(text)
        for text in ("10.00", "-10.00", "0.00", "0.01", "99999999999999.99")
    ],
    StringType(): EDGE_CASE_TEXTS,
}


def _random_value(
    rng: random.Random, parent: str, name: str, dtype: DataType
) -> object:
    if rng.random() < 0.1:
        return None
    if isinstance(dtype, ArrayType):
        return [
            _random_value(rng, parent, name, dtype.elementType)
            for _ in range(rng.choice([0, 1, 2, 3, 6, 30]))
        ]
    if isinstance(dtype, StructType):
        return {
            field.name: _random_value(rng, name, field.name, field.dataType)
            for field in dtype
        }
    is_guid = dtype == StringType() and name.endswith("id")
    pool = (
        _VALUES_BY_COLUMN.get(f"{parent}.{name}")
        or _VALUES_BY_COLUMN.get(name)
        or (_GUIDS if is_guid else _VALUES_BY_TYPE[dtype])
    )
    return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)


def _rows(rng: random.Random, table: TableSchema, keys: list[dict]) -> list[dict]:
    return [
        {
            field.name: _random_value(rng, table.name, field.name, field.dataType)
            for field in table.struct
        }
        | key
        for key in keys
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_entity_keys(
        table: str, ids: list, referenced: tuple[str, ...] = ()
    ) -> list[dict]:
        """Assign a random entity to each ID, using the ``referenced`` entities for foreign key targets."""
        entities = [
            rng.choice(referenced if referenced and n < 36 else TABLES[table].entities)
            for n in range(len(ids))
        ]
        entities[-1] = "Other"
        return [
            {"record_id": id_, "entity": entity}
            for id_, entity in zip(ids, entities, strict=True)
        ]

    attributes = "gender contact_type candidate_status statuscode programtype commercialized academiccatalog untrueprogram"
    keys_by_table = {
        "crm_contact": [
            {"person_id": id_, **({"statecode": 0} if id_ == 1 else {})}
            for id_ in range(-1, 26)
        ],
        "crm_person_record": make_entity_keys(
            "crm_person_record", list(range(-5, 700))
        ),
        "crm_opportunity": [
            {"opportunity_id": id_, "modifiedon": timestamp}
            for id_ in range(90)
            for timestamp in rng.sample(_TIMES, rng.choice([1, 2, 5]))
        ],
        "crm_admission": make_entity_keys(
            "crm_admission", list(range(400)), ("admission", "grant")
        ),
        "crm_program": [{"programid": id_} for id_ in [*_GUIDS[:38], ""]],
        "crm_catalog": make_entity_keys(
            "crm_catalog",
            _GUIDS + [f"link{number}" for number in range(600)],
            (
                "programtype",
                "school",
                "school",
                "agrupation",
                "product",
                "product",
                "event",
            ),
        ),
        "crm_stringmap": [
            {
                "stringmapid": f"label{number}",
                "attributename": rng.choice([*attributes.split(), "comercialcatalog"]),
                "attributevalue": rng.choice([0, 1, 2, 10]),
                "objecttypecode": rng.choice(["contact", "program", "opportunity"]),
                "langid": rng.choice([1033, 3082]),
            }
            for number in range(250)
        ],
        "oa_applicant": [{"person_id_oa": id_} for id_ in range(60)],
        "erp_ledgertable": [
            {"dataareaid": company, "accountnum": account}
            for company in _VALUES_BY_COLUMN["dataareaid"]
            for account in rng.sample(_VALUES_BY_COLUMN["accountnum"], 4)
        ],
        "erp_ledgertrans": [
            {"dataareaid": company, "recid": id_}
            for company in _VALUES_BY_COLUMN["dataareaid"]
            for id_ in [
                -(2**63),
                2**63 - 1,
                *rng.sample(range(500), 120 if company == "abc" else 15),
            ]
        ],
        "store_dump": [
            {"entity": entity, "row_id": id_}
            for entity in (
                *TABLES["store_dump"].entities,
                "sqlite_stat1",
                "../Odd table",
            )
            for id_ in range({"tracks": 230, "invoice_items": 400}.get(entity, 22))
        ],
    }
    tables = {
        name: _rows(rng, TABLES[name], keys) for name, keys in keys_by_table.items()
    }
    for table_name in ("crm_opportunity", "store_dump"):
        tables[table_name] += rng.choices(tables[table_name], k=60)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"landing_file": generate_edge_case_files(rng, EDGE_CASE_TEXTS)}
