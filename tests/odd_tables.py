"""Small source tables covering the edge cases that their few constraints allow.

All names, figures and malformed CSV lines are synthetic test data. Values are drawn from short
lists, so ties, duplicates, nulls and boundary values are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from marketpanel import model
from marketpanel.sources import tables
from marketpanel.streaming.revisions import FEED
from tests.support import create_arrow_table

POPULATION_YEARS = (1959, 1960, *range(1986, 2000), 2035, 2036)

SCHEMAS = {
    tables.OBSERVATIONS: "country_code string, country_name string, market_year int,"
    " attribute_description string, unit_description string, value decimal(24,4)",
    tables.REGISTER: "line_no bigint, iso2_code string, iso3_code string, label_en string,"
    " continent string, region string, geo_shape string",
    tables.RULES: "line_no bigint, source_name string, iso3 string, action string, note string",
    tables.POPULATION: "country_name string, country_code string, "
    + ", ".join(f"y{year} decimal(18,1)" for year in POPULATION_YEARS),
    tables.REVISIONS: FEED.ddl,
    tables.EXPORT_LINES: "snapshot_date date, source string, file_no bigint, line_no bigint,"
    " line_text string",
    tables.STRATEGIES: "strategy_id bigint, strategy_name string, w_growth decimal(3,2),"
    " w_headroom decimal(3,2), w_size decimal(3,2), w_population decimal(3,2),"
    " min_population bigint",
}

COUNTRY_LABELS = [
    prefix + suffix
    for prefix in ("Al", "Bor", "Ced", "Dorn")
    for suffix in "a ia ea land o".split()
]
COUNTRY_LABELS += [f"Republic of {label}mark" for label in COUNTRY_LABELS[:10]]
KEYS_BY_LABEL = {label: f"K{index:02}" for index, label in enumerate(COUNTRY_LABELS)}
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "Шец",
    "?!",
    " (North)",
    "Alla",
    "Alamark",
    "of Republic",
    "Bloc",
]
EDGE_CASE_KEYS = [None, "", "k01", "K01 ", "TOOLONG", "ZZZ"]
ATTRIBUTES = [
    *model.MEASURES,
    "Arabica Production",
    "Other Production",
    "production",
    "",
    None,
]
VALUES = [None, *map(Decimal, ("0", "1", "30", "60", "900", "-1", "0.0001", "1e15"))]


def _generate_spelling_variants(label: str) -> list[str]:
    return [
        label.upper(),
        label.replace("a", "á"),
        f"{label}.",
        f"{label} (North)",
        f"{label} (a) (b)",
    ]


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = [
        (
            KEYS_BY_LABEL[label][1:],
            label,
            year,
            "Domestic Consumption",
            "BAGS",
            Decimal(rng.choice([1, 2, 60])),
        )
        for label in COUNTRY_LABELS[:-4]
        for year in range(1985, rng.randint(1992, 2000))
        if year != 1994 and rng.random() < 0.85
    ]
    names = (
        COUNTRY_LABELS[:12]
        + EDGE_CASE_NAMES
        + [
            name
            for label in COUNTRY_LABELS[:8]
            for name in _generate_spelling_variants(label)
        ]
    )
    codes = [None, "", "NA", *(f"{number:02}" for number in range(900))]
    years = [None, -1, 1959, 1960, 1990, 1991, 1993, 1998, 2036]
    choices = (codes, names, years, ATTRIBUTES, ["BAGS", "MT", None], VALUES)
    rows += [tuple(map(rng.choice, choices)) for _ in range(150)]
    rows += [(None, *map(rng.choice, choices[1:])) for _ in range(450)]
    return rows + rng.sample(rows, 40)


def _generate_register(rng: random.Random) -> list[tuple]:
    continents = ["East", "West", "", None]
    entries = [
        (key[1:], key, label, rng.choice(continents))
        for label, key in KEYS_BY_LABEL.items()
    ]
    choices = (
        [None, "NA", "01", "SIXSIX"],
        EDGE_CASE_KEYS[:2] + ["TOOLONG", "K01", "K02", "K05"],
    )
    labels = COUNTRY_LABELS[:6] + ["Шец", None, None, "", "Bloc"]
    entries += [
        (*map(rng.choice, choices), rng.choice(labels), None) for _ in range(12)
    ]
    rng.shuffle(entries)
    return [
        (3 * index - 9, *entry, "Inner", "1,2;" * index)
        for index, entry in enumerate(entries)
    ]


def _generate_rules(rng: random.Random) -> list[tuple]:
    names = (
        EDGE_CASE_NAMES
        + COUNTRY_LABELS[:2]
        + ["Newland", *(f"{label} (North)" for label in COUNTRY_LABELS[:10])]
    )
    choices = (
        names,
        EDGE_CASE_KEYS + list(KEYS_BY_LABEL.values()),
        ["map"] * 6 + ["exclude", "Map", None],
    )
    return [(2 * index, *map(rng.choice, choices), None) for index in range(40)]


def _generate_population(rng: random.Random) -> list[tuple]:
    sizes = [
        "5000000",
        "5000001",
        "20000000",
        "20000000.9",
        "50000000",
        "7e9",
        "3e7",
        "1e8",
    ]
    values = [None, *map(Decimal, ["0", "-0.5", "-3", *sizes * 3])]
    rows = [
        (
            rng.choice([None, "Land"]),
            code,
            *(rng.choice(values) for _ in POPULATION_YEARS),
        )
        for code in [*list(KEYS_BY_LABEL.values())[1:], *EDGE_CASE_KEYS]
    ]
    conflicting_rows = [
        (
            *row[:2],
            *(
                rng.choice([value, value, None, rng.choice(values)])
                for value in row[2:]
            ),
        )
        for row in rng.sample(rows, 10)
    ]
    return rows + conflicting_rows + rng.sample(rows, 6)


def _generate_revisions(rng: random.Random) -> list[tuple]:
    names = (
        COUNTRY_LABELS[6:9]
        + COUNTRY_LABELS[-3:]
        + _generate_spelling_variants(COUNTRY_LABELS[7])[:2]
        + [None, "", "Bloc", "Newland"]
    )
    choices = (
        names,
        [None, 1959, 1989, 1998, 1999, 2035],
        [*ATTRIBUTES[:4:3], "Other", None],
        VALUES,
    )
    rows = []
    for revision_id in rng.sample(range(-50, 1000), 400):
        published_at = datetime(2025, 3, 29, 23, 30) + timedelta(
            hours=rng.choice([0, 1, 3, 60, 2400])
        )
        received_at = published_at + timedelta(
            hours=24, microseconds=rng.choice([-9, 0, 1, 10**12])
        )
        rows.append((revision_id, published_at, received_at, *map(rng.choice, choices)))
    return rows + rng.choices(rows, k=80)


def _build_valid_delivery() -> dict[tuple[str, int], list[str]]:
    return {
        ("observations", 2): [
            "﻿Value,Market_Year,Attribute_Description,Country_Name,,",
            '1.5,"2020",Production,"Alá, ""Old"""',
            "",
            "NA,2021,Domestic Consumption,Bora",
            "2,N/A,Imports,Bora,,x",
        ],
        ("codes", 2): [
            " iso3_Code ;LABEL_EN;iso2code",
            'AAA;"Ala; Old";NA',
            "BBB;Bora",
        ],
        ("codes", 10): ["label en;ISO3CODE", "Bora;CCC", "Other;AAA"],
        ("population", 1): [
            '"',
            "",
            "x",
            "",
            "Country Code, 2020,2021,12345",
            'AAA,1.9,"null",x',
        ],
        ("overrides", 1): [
            "action,iso3,source_name",
            "exclude,AAA,Bloc",
            "map,BBB,Bloc",
        ],
    }


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    fields = [
        "",
        '""',
        "NA",
        "2019",
        "2021",
        '"2020"',
        "-1.25",
        "1.",
        "1e3",
        " 7",
        "12345",
        "map",
    ]
    fields += [
        "exclude",
        "Bora",
        "Imports",
        '"a,b;c"',
        '"a""b"',
        'a"b',
        '"open',
        '"a"b',
        "7\x85",
    ]
    fuzzed_delivery = _build_valid_delivery()
    for (source, _), lines in fuzzed_delivery.items():
        separator = ";" if source == "codes" else ","
        lines += [
            separator.join(rng.choices(fields, k=rng.randint(1, 7))) for _ in range(150)
        ]

    def build_delivery_with_line(source: str, file_no: int, line: str) -> dict:
        delivery = _build_valid_delivery()
        delivery[source, file_no].append(line)
        return delivery

    bad_header_delivery = {
        ("observations", 1): ['"Country_Name,Value', "a,1"],
        ("observations", 2): ["", "Country_Name"],
        ("codes", 1): ["ISO3 CODE;iso3_code;LABEL EN;;"],
        ("population", 1): ["Country Code,2020"],
        ("population", 2): [""] * 4 + ["Country Code,020, 20"],
    }
    deliveries = [
        {("prices", 1): ["a,b"]},
        _build_valid_delivery(),
        bad_header_delivery,
        fuzzed_delivery,
        build_delivery_with_line("observations", 2, "3,2021,Imports,"),
        build_delivery_with_line("population", 1, "AAA,1"),
        build_delivery_with_line("observations", 2, "4,2022,Exports,BORA"),
    ]
    return [
        (date(2020 + year_offset, 7, 1), source, file_no, line_no, text)
        for year_offset, delivery in enumerate(deliveries)
        for (source, file_no), lines in delivery.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _build_strategies() -> list[tuple]:
    weights = [
        "0 0 0 0",
        "1 0 0 0",
        "0 0.5 0 0",
        "0 0 0.25 0.25",
        "0 0 0.25 0.25",
        "1 1 1 1",
    ]
    settings = [
        (w, min_population)
        for w in weights
        for min_population in (5_000_000, 100_000_000)
    ]
    return [
        (-n, None, *map(Decimal, w.split()), min_population)
        for n, (w, min_population) in enumerate(settings)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        tables.OBSERVATIONS: _generate_observations(rng),
        tables.REGISTER: _generate_register(rng),
        tables.RULES: _generate_rules(rng),
        tables.POPULATION: _generate_population(rng),
        tables.REVISIONS: _generate_revisions(rng),
        tables.EXPORT_LINES: _generate_export_lines(rng),
        tables.STRATEGIES: _build_strategies(),
    }


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], schemas: dict = SCHEMAS
) -> Path:
    """Write all source tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in schemas.items():
        pq.write_table(
            create_arrow_table(ddl, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir
