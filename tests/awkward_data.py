"""Small raw tables covering edge cases: missing values, ties, duplicates, hot keys and unusual text.

All applicants, lenders and files are synthetic test data, and the malformed values are intentional.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import FEED_SCHEMAS, RAW_TABLE_SCHEMAS

HOT_APPLICANT = "POOL"

_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_DATES = [
    *(
        "2024-03-05",
        "05/03/2024",
        "5/3/2024",
        "05-03-2024",
        "2024/03/05",
        "1709596800",
        "2024-3-5",
    ),
    *(
        "1709596801",
        "1709683199",
        "1709593200",
        "001709600400",
        "2024/25/03",
        "2024-02-29",
        "2023-12-31",
    ),
    *(
        " 2022-07-01\t",
        "\xa01/1/2021\N{IDEOGRAPHIC SPACE}",
        "1/6/2025\n",
        "1999-12-31",
        "2024/13/01",
        "1969-12-31",
    ),
    *(
        None,
        "",
        "  ",
        "inconnue",
        "31/02/2024",
        "2023-02-29",
        "03/25/2024",
        "20240305",
        "05/03/24",
        "2024-03",
    ),
    *(
        "1709596800.0",
        "1709596800000",
        "9" * 30,
        "2024-03-05 10:00:00",
        "0000-01-01",
        "2024-03/05",
        "+2024-03-05",
    ),
]
_FREE_TEXT = [
    'vente, "gros" et détail',
    "un\ndeux",
    "a\r\nb",
    "x\ry",
    '"',
    "\\",
    "#tag",
    "a.b`c",
    "NaN",
    "null",
]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_HIGH_CODE_POINT_CHARS = ["\N{SEEDLING}", "\N{FULLWIDTH TILDE}"]
_CATEGORIES = {
    "pays": [
        "CMR",
        "cmr",
        " Cameroun\t",
        "RCA",
        "rca",
        "caf",
        "Guinee Eq.",
        "GUINÉE",
        "gabon\xa0",
        "Tchad",
        "congo",
    ],
    "secteur_activite": [
        "AGRI",
        "agriculture",
        "services",
        "Negoce",
        "artisan",
        "élevage",
        "petit TAXI",
        *_FREE_TEXT,
    ],
    "zone": [
        "urban",
        "URBAIN",
        "periurbain",
        "peri urbain",
        "rural",
        "\N{EM SPACE}rural",
        *_HIGH_CODE_POINT_CHARS,
    ],
    "statut_final": [
        "rembourse",
        "CLOTURE",
        "defaut",
        " impaye",
        "en cours",
        "EnCours",
        "actif",
        "en_cours",
        "payé",
    ],
    "operateur": [
        "MTN",
        "mtn momo",
        "MTNMoMo",
        "mtmmomo",
        "Orange Money",
        "mixte",
        "Multi-Operateur",
        "camtel\t",
    ],
}
_NUMBERS = {
    "age": [14, 17, 18, 30, 45, 75, 76, 120, -1],
    "revenu_mensuel_xaf": [
        -250_000.0,
        0.0,
        0.5,
        80_000.0,
        100_000.0,
        123_456.78,
        150_000.0,
        3e6,
        9e9,
    ],
    "anciennete_emploi": [
        0.0,
        -0.0,
        6.0,
        6.0,
        6.0,
        6.0,
        6.0,
        6.0,
        6.0,
        6.0,
        6.0,
        121.0,
    ],
    "ratio_endettement": [-0.06, 0.0, 0.125, 0.33, 0.5, 1.0, 1.0000001, 3.0],
    "historique_credit": [299.0, 440.0, 571.5, 572.0, 600.0, 718.0, 850.0],
    "nb_credits_actifs": [0, 1, 2, 9],
    "mobile_money_score": [0.0, 5.0, 49.9, 100.0],
    "defaut_paiement": [0, 0, 0, 0, 0, 0, 1, 1, 2],
    "montant_xaf": [500.0, 50_000.0, 72_800.25, 5e6, 5e8],
    "duree_mois": [3, 12, 48],
    "nb_retards": [0, 0, 2, 8],
    "jours_retard_max": [0.0, 30.0, 999.0, -3.0],
    "nb_transactions_mois": [1.0, 20.0],
    "volume_entrant_xaf": [0.0, 300.0, 49_999.0, 50_000.0, 2e6],
    "volume_sortant_xaf": [0.0, 200.0, 75_000.0, -10.0],
    "regularite_score": [0.1, 55.5, 100.0],
    "anciennete_compte_mois": [-2, -1, 0, 1, 84],
}
_LENDER_IDS = [
    "PTN-1",
    "PTN-1",
    "PTN-1",
    "PTN-2",
    "PTN-3",
    "ptn-1",
    "PTN-1 ",
    "PTN-404",
    "",
    None,
]
_BAD_NUMBERS = [
    "12 500",
    '"1,5"',
    "n.c.",
    " 7",
    "1d",
    "Infinity",
    "0x10",
    "9" * 20,
    "1.0",
    "NaN",
    '""',
    "-",
]


def _random_applicant_id(rng):
    if rng.random() < 1 / 3:
        return HOT_APPLICANT
    return rng.choice(["A-{}", "A-{}", "a-{}", "A-{} ", "É,{}"]).format(
        rng.randrange(90)
    )


def _random_value(rng, column):
    if column == "applicant_id":
        return _random_applicant_id(rng)
    if column == "credit_id":
        return f"C-{rng.randrange(400)}"
    if column == "partenaire_id":
        return rng.choice(_LENDER_IDS)
    if column.startswith("date_"):
        return rng.choice(_DATES)
    if column in _CATEGORIES:
        return rng.choice([*_CATEGORIES[column], None, "", " \t"])
    values = _NUMBERS[column]
    missing_values = _MISSING_VALUES if isinstance(values[0], float) else [None]
    return rng.choice(missing_values if rng.random() < 0.15 else values)


def _random_row(rng, table, **overrides):
    return {
        column: overrides[column] if column in overrides else _random_value(rng, column)
        for column in RAW_TABLE_SCHEMAS[table].names
    }


def _add_duplicates(rng, rows):
    """Duplicate a sample of rows, and add skew by repeating one row until it makes up about a third of the table."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _format_csv_field(rng, value):
    text = (
        ""
        if value is None
        else "NaN" if value != value else str(value).replace("\n", " ")
    )
    needs_quotes = '"' in text or "," in text or rng.random() < 0.2
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_text(rng, feed, num_lines):
    header = FEED_SCHEMAS[feed].names
    records = []
    for _ in range(num_lines):
        fields = [
            _format_csv_field(rng, _random_value(rng, column)) for column in header
        ]
        corrupted_fields = [*fields]
        corrupted_fields[rng.randrange(len(fields))] = rng.choice(_BAD_NUMBERS)
        malformed_records = [
            fields[:-1],
            [*fields, ""],
            [""],
            [" "],
            header,
            [";".join(header)],
            corrupted_fields,
            corrupted_fields,
            corrupted_fields,
        ]
        records.append(rng.choice(malformed_records) if rng.random() < 0.4 else fields)
    line_end = rng.choice(["\n", "\r\n"])
    body = line_end.join(",".join(fields) for fields in [header, *records])
    return (
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + body
        + rng.choice(["", line_end])
    )


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    start = datetime(2025, 12, 30, 22)

    def random_timestamp():
        return start + timedelta(hours=rng.randrange(6))

    credit_rows = [_random_row(rng, "credit_history") for _ in range(700)]
    credits_by_key = {
        (row["applicant_id"], row["credit_id"]): row for row in credit_rows
    }
    update_keys = [
        *rng.sample(sorted(credits_by_key), 60),
        *((_random_applicant_id(rng), f"N-{i}") for i in range(40)),
    ]
    updates = [
        _random_row(
            rng,
            "credit_updates",
            update_id=update_id,
            reported_at=random_timestamp(),
            applicant_id=applicant_id,
            credit_id=credit_id,
        )
        for update_id, (applicant_id, credit_id) in enumerate(
            rng.choices(update_keys, k=200)
        )
    ]
    account_holders = sorted({_random_applicant_id(rng) for _ in range(500)})
    csv_files = [
        (feed, _generate_csv_text(rng, feed, num_lines))
        for num_lines in (0, 1, 3, 40, 200)
        for feed in FEED_SCHEMAS
    ]
    csv_files += [("applicants", ""), ("applicants", "\nA-1,2")]
    csv_files += [
        ("Applicants", "a,b,c\n1,2.5,\n-3,4,NaN\n5,6"),
        ("other", '"a,b"\n1.'),
    ]
    return {
        "applicants": [
            _random_row(rng, "applicants", source_seq=seq)
            for seq in rng.sample(range(-100, 10_000), 700)
        ],
        "credit_history": _add_duplicates(rng, list(credits_by_key.values())),
        "mobile_money_transactions": [
            _random_row(rng, "mobile_money_transactions", applicant_id=applicant_id)
            for applicant_id in account_holders
        ],
        "partners_metadata": [
            dict(zip(RAW_TABLE_SCHEMAS["partners_metadata"].names, lender, strict=True))
            for lender in [
                ("PTN-1", 'Caisse "Une", SA', "banque", "CMR", 572, 10),
                ("PTN-2", "", "microfinance", "GAB", 440, 20),
                ("PTN-3", "__unknown", "banque", "TCD", 572, 30),
                ("PTN-4", "__unknown", "cooperative", "TCD", 900, 40),
            ]
        ],
        "scoring_requests": _add_duplicates(
            rng,
            [
                _random_row(
                    rng,
                    "scoring_requests",
                    request_id=request_id,
                    sent_at=random_timestamp(),
                )
                for request_id in range(300)
            ],
        )
        + [
            _random_row(
                rng,
                "scoring_requests",
                request_id=-1,
                sent_at=start,
                pays="Sénégal",
                zone="insulaire",
            )
        ],
        "credit_updates": _add_duplicates(rng, updates),
        "csv_deliveries": [
            {
                "file_id": file_id,
                "feed": feed,
                "file_name": f"{file_id}.csv",
                "csv_text": text,
            }
            for file_id, (feed, text) in enumerate(csv_files)
        ],
    }


def make_degenerate_tables():
    """Build minimal tables with constant or all-null features and a single label class."""
    timestamp = datetime(2026, 1, 1)
    form_fields = {"age": 30, "ratio_endettement": 0.1, "zone": "rural"}
    return {
        "applicants": [
            {
                "source_seq": n,
                "applicant_id": f"A-{n}",
                "defaut_paiement": 0,
                **form_fields,
            }
            for n in range(3)
        ],
        "credit_history": [{"applicant_id": "A-0", "credit_id": "C-0"}],
        "mobile_money_transactions": [{"applicant_id": "A-1"}],
        "scoring_requests": [
            {"request_id": 1, "sent_at": timestamp, "applicant_id": "A-0"},
            {
                "request_id": 2,
                "sent_at": timestamp,
                "applicant_id": "B",
                "pays": "cmr",
                "ratio_endettement": 2.0,
            },
        ],
        "credit_updates": [
            {
                "update_id": 1,
                "reported_at": timestamp,
                "applicant_id": "B",
                "credit_id": "C-0",
            }
        ],
    }


def write_rows(path, table, rows):
    """Write rows of a raw table to a single Parquet file, filling omitted columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLE_SCHEMAS[table])), path
    )


def write_tables(data_dir, tables):
    """Write every raw table to ``data_dir``; those missing from ``tables`` are written empty."""
    for name in RAW_TABLE_SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
