"""Landed file generators and a naive reference parser. All data and file corruption are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime

from tests.support import read_table

MAIL_COLUMNS = (
    "message_id",
    "campaign",
    "email",
    "action",
    "action_time",
    "link",
    "amount",
)
LEGACY_COLUMNS = {
    "task": ("task_id", "subject", "notes", "status", "creation_date", "actual_end"),
    "followup": (
        "followup_id",
        "opportunity_id",
        "enrollment_id",
        "task_type",
        "subject",
        "call_feedback",
        "status",
        "creation_date",
    ),
}

_QUOTE = {"mail": '"', "mail_zip": '"', "legacy": "|", "blocks": '"'}
_RECORD_TERMINATORS = {
    "mail": "\r\n",
    "mail_zip": "\r\n",
    "legacy": "\n\r",
    "blocks": "\n",
}

_NUMBERS = ["1", "2", "3", "12.0", "-7", "12.5", "1e2", "?", " 4", "9" * 20, ""]
_ISO_TIMES = [
    "2016-01-31 23:59:00",
    "2016-03-27 02:30:00",
    "2016-02-30 00:00:00",
    "2016",
    "",
]
_DAY_FIRST_TIMES = [
    "31/01/2017 23:59:00",
    "26/03/2017 02:30:00",
    "31/02/2017 10:00:00",
    "1/1/2017 24:00:00",
]
_VALUES_BY_COLUMN = {
    "action": ["sent", "open", "click", "bounce", "Open", ""],
    "campaign": ["Beca “Ñ” 500 €", 'say "hi"; bye', "two\r\nlines", ""],
    "link": ["www.site.example/a", ""],
    "email": [
        "u1@mail.example",
        " U1@MAIL.EXAMPLE\xa0",
        "u2@mail.example",
        "stranger@mail.example",
        " ",
        "",
    ],
    "action_time": [*_DAY_FIRST_TIMES, "ayer", ""],
    "amount": [
        "12,50 €",
        "0,00 €",
        "12,5 €",
        "-1,00 €",
        "9" * 17 + ",00 €",
        "gratis",
        "",
    ],
    "creation_date": _ISO_TIMES,
    "actual_end": _ISO_TIMES,
    "playlist_id": ["1", "+2", ""],
    "rating": ["3", "3.0", "4.5", "1e0", ""],
}


def csv_bytes(
    records: Sequence[Sequence[str]], dialect: str, charset: str = "utf-8"
) -> bytes:
    quote = _QUOTE[dialect]

    def escape(value: str) -> str:
        return (
            quote + value.replace(quote, quote * 2) + quote
            if set(value) & {quote, ";", "\r", "\n"}
            else value
        )

    return "".join(
        ";".join(map(escape, record)) + _RECORD_TERMINATORS[dialect]
        for record in records
    ).encode(charset)


def zip_bytes(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"export{index}.csv", member)
    return buffer.getvalue()


def make_landed_file(
    path: str,
    dataset: str,
    dialect: str,
    content: bytes,
    charset: str = "utf-8",
    day: int = 1,
) -> dict:
    return {
        "file_path": path,
        "dataset": dataset,
        "dialect": dialect,
        "charset": charset,
        "modified_at": datetime(2017, 1, day),
        "content": content,
    }


def generate_edge_case_files(rng: random.Random, texts: Sequence[str]) -> list[dict]:
    def make_records(header: Sequence[str], count: int) -> list[list[str]]:
        pools = [
            _VALUES_BY_COLUMN.get(name, _NUMBERS if name.endswith("_id") else texts)
            for name in header
        ]
        records = [[rng.choice(pool) for pool in pools] for _ in range(count)]
        return [
            rng.choices([record, record[:-1], [*record, "extra"]], [18, 1, 1])[0]
            for record in records
        ]

    files = []
    for index in range(12):
        header, charset = rng.sample(MAIL_COLUMNS, rng.choice([6, 7])), rng.choice(
            ["cp1252", "utf-8"]
        )
        bom = b"\xef\xbb\xbf" if charset == "utf-8" and rng.random() < 0.5 else b""
        content = bom + csv_bytes(
            [header, *make_records(header, rng.choice([0, 20, 40]))], "mail", charset
        )
        dataset = rng.choice(["marketing", "info", "../Odd name"])
        files.append(
            make_landed_file(f"mail/{index}.csv", dataset, "mail", content, charset)
        )
        files.append(
            make_landed_file(
                f"mail/{index}.zip",
                "marketing",
                "mail_zip",
                zip_bytes(content),
                charset,
            )
        )
    readable_csv = csv_bytes(
        [MAIL_COLUMNS, *make_records(MAIL_COLUMNS, 5)], "mail", "cp1252"
    )
    files += [
        make_landed_file(
            "mail/undecodable.csv", "exec", "mail", readable_csv + b"\x81", "cp1252"
        ),
        make_landed_file("mail/_empty 100%.csv", "exec", "mail", b""),
        make_landed_file(
            "../mail/cut.zip",
            "marketing",
            "mail_zip",
            zip_bytes(readable_csv)[:-30],
            "cp1252",
        ),
    ]
    for dataset, header in LEGACY_COLUMNS.items():
        first, second = (
            gzip.compress(csv_bytes([header, *make_records(header, 30)], "legacy"))
            for _ in range(2)
        )
        for name, content in {
            "once": first,
            "appended": first + second + second,
            "cut": second[:-9],
        }.items():
            files.append(
                make_landed_file(
                    f"crm/{dataset}-{name}.csv.gz", dataset, "legacy", content
                )
            )
    tail_blocks = [f"00000_{block}" for block in (1, 2, 9, 10, 11)]
    folders = {
        "a": ["00000", *tail_blocks, "stray"],
        "a/b": ["00000", *tail_blocks],
        "headless": tail_blocks,
        "bare": ["00000"],
    }
    for folder, blocks in folders.items():
        header = rng.sample(["playlist_id", "track_id", "rating", "note"], 4)
        for block in blocks:
            size = (
                0
                if folder == "bare"
                else 1100 if (folder, block) == ("a", "00000") else 7
            )
            content = gzip.compress(
                csv_bytes(
                    [header] * (block == "00000") + make_records(header, size), "blocks"
                )
            )
            payload = content[:-5] if block == "00000_2" else content
            files.append(
                make_landed_file(
                    f"store/{folder}/{block}.csv.gz", "playlist", "blocks", payload
                )
            )
    return [
        file
        | {"modified_at": datetime(rng.choice([2016, 2017]), rng.choice([1, 12]), 1)}
        for file in files
    ]


def parse_records(file: dict) -> list[list[str]] | None:
    """Return all records in a file, including the header, or None if the file is unreadable."""
    content = file["content"]
    dialect = file["dialect"]
    try:
        if dialect == "mail_zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.namelist()[0])
        elif dialect != "mail":
            content = gzip.decompress(content)
        text = content.decode(file["charset"]).removeprefix(
            "\N{ZERO WIDTH NO-BREAK SPACE}"
        )
    except (EOFError, OSError, UnicodeDecodeError, zipfile.BadZipFile):
        return None
    quote = _QUOTE[dialect]
    terminator = _RECORD_TERMINATORS[dialect]
    field_pattern = re.compile(
        f"(?:[{quote}]((?:[^{quote}]|[{quote}]{{2}})*)[{quote}]|([^;\r\n]*))(;|{terminator})"
    )
    records, record = [], []
    for quoted, unquoted, delimiter in field_pattern.findall(text):
        record.append(quoted.replace(quote * 2, quote) or unquoted)
        if delimiter == terminator:
            records.append(record)
            record = []
    return records


def records_to_dicts(
    header: Sequence[str], records: Sequence[Sequence[str]]
) -> list[dict]:
    """Convert records to dicts, dropping those with the wrong field count and mapping empty fields to None."""
    valid_records = (record for record in records if len(record) == len(header))
    return [
        {name: value or None for name, value in zip(header, record, strict=True)}
        for record in valid_records
    ]


def iter_valid_records(source: str, *dialects: str) -> Iterator[tuple[dict, dict]]:
    """Yield ``(file, record)`` for each valid record in files of the given ``dialects``."""
    for file in read_table(source, "landing_file"):
        if file["dialect"] in dialects and (records := parse_records(file)):
            header, *rows = records
            for record in records_to_dicts(
                header,
                [row for row in rows if file["dialect"] != "legacy" or row != header],
            ):
                yield file, record
