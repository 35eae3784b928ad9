"""A small, complete set of input tables covering edge cases. All data is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import make_fill_row

KNOWN_CODES = [
    "velanwiki",
    "alphawiki",
    "betawiki",
    "gammaquote",
    "1950",
    "épsilonwiki",
    "Zetawiki",
    "a|27",
]
CODES = [*KNOWN_CODES, "Velanwiki", "velanwiki ", "newwiki", "\U0001f600wiki", "～wiki"]
COUNTRIES = [1950, 1951, 30, 9, 100]
GENDERS = [701] * 6 + [702] * 3 + [703, None]
YEARS = [1950] * 5 + [1951, 1900, 1999, 2000, 1899, 0, -5, -1303, 19500, None, None]
OCCUPATIONS = list(range(5000, 5030))
PEOPLE = [-7, 0, *range(1001, 1140), 2**62]

# Synthetic, deliberately malformed input lines.
BAD_LINES = [
    "",
    ",",
    "id,value",
    r"\N,701",
    " 1001,701",
    "1001 ,701",
    "+1001,30",
    "Q1001,30",
    "１００１,30",
    "-,1",
    "1e3,1",
]
BAD_LINES += [
    "9223372036854775808,30",
    "1001",
    "1001,",
    r"1001,\N",
    "1001,3.0",
    "1001;30",
    "1002,30 ",
]
REPAIRED_PEOPLE = [
    "2001,701,19x4,2",
    "2002,702,,",
    "2003,701,1950,4000000000",
    "2004,701,1950,1,extra",
    "0002005,701,-0,01",
]
LABEL_FIELDS = [
    "plain",
    '"a, b"',
    r'"say \"hi\""',
    '"say ""hi"""',
    r"a\,b",
    r"\N",
    r'"\N"',
    r"\\N",
    r"\Nx",
    "NA",
    "",
    '""',
]
LABEL_FIELDS += [
    '"never closed',
    '"half""',
    "cut\\",
    'mid"dle""',
    '"done"junk',
    "one,two",
    r"\t\n\r\b\0\Z\q\\",
    " padded ",
]
LABEL_FIELDS += ["\\\U0001f600", "long\\, " * 40, '"\\', "a\\\\,b", "line break"]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files = _generate_files(rng)
    listing = [(path, True) for path in files] + _generate_dump_listing()
    tables = {
        "fills": _fills(),
        **_generate_snapshots(rng),
        "wiki_project": [
            (1950 + 7 * n, code, project_type, label, None)
            for n, (code, project_type, label) in enumerate(
                zip(
                    [*KNOWN_CODES, "unusedwiki"],
                    [
                        "wikipedia",
                        "wikipedia",
                        None,
                        "quotations",
                        "wikipedia",
                        "Wikipedia",
                        "wikipedia",
                        "news",
                        "wikipedia",
                    ],
                    [
                        "Velan",
                        'The "A"',
                        "back\\slash",
                        None,
                        "}{",
                        "line\nfeed",
                        "",
                        "NA",
                        "Unused",
                    ],
                )
            )
        ],
        "entity_label": _generate_labels(rng),
        "entity_claim": _generate_claims(rng),
        "file_listing": [
            (path, is_readable, datetime(2024, 5, 1, tzinfo=UTC))
            for path, is_readable in listing
        ],
        "file_line": [
            (path, 3 * n + 2, text)
            for path, lines in files.items()
            for n, text in enumerate(lines)
        ],
        "human_change": _changes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _fills() -> list[tuple]:
    stages = {
        "parse": {"exception": 'disk "active" full'},
        "Load": {"exception": ""},
        "metrics": {"exception": None},
        "x": {},
    }
    return [
        make_fill_row(1, "2023-09-04", active=True, deleted_date="2023-12-06"),
        (2, date(2023, 10, 2), 1, None),
        make_fill_row(3, "2023-10-02", note={"active": True}),
        make_fill_row(4, "2023-11-06", active=False),
        make_fill_row(5, "2023-11-06", active=True, stages=stages),
        make_fill_row(6, "2023-11-06", active=None, deleted_date=None),
        (7, date(2024, 1, 1), 2, '{"active": "true"}'),
        (8, date(2024, 2, 12), 9, '{"active": true}'),
        make_fill_row(10, "2024-04-01", active=True),
        make_fill_row(11, "2024-04-22", active=True),
        make_fill_row(12, "2024-04-22", active=None),
        make_fill_row(14, "2023-11-20", active=True),
        make_fill_row(15, "2024-05-06", active=None),
    ]


def _generate_person(rng: random.Random) -> dict:
    sitelinks = rng.sample(
        CODES[: rng.choice([2, 4, len(CODES)])], rng.choice([0, 1, 2, 2])
    )
    return {
        "gender": rng.choice(GENDERS),
        "born": rng.choice(YEARS),
        "died": rng.choice([None, None, 1950, 2030, -1250]),
        "count": rng.choice([len(sitelinks)] * 4 + [0, 3, None]),
        "sitelink": CODES if rng.random() < 0.05 else sitelinks,
        "country": rng.sample(
            COUNTRIES[: rng.choice([2, 5])], rng.choice([0, 1, 1, 2])
        ),
        "occupation": rng.sample([*OCCUPATIONS, 5999], rng.choice([0, 1, 3])),
    }


def _generate_snapshots(rng: random.Random) -> dict[str, list[tuple]]:
    tables = {
        name: []
        for name in (
            "human",
            "human_sitelink",
            "human_country",
            "human_occupation",
            "occupation_parent",
        )
    }
    people = {qid: _generate_person(rng) for qid in PEOPLE}
    for fill_id in (2, 4, 5, 6, 14, 10, 11, 12, 15, 99):
        for qid, person in people.items():
            if rng.random() < 0.3:
                changed_field = rng.choice(list(person))
                person[changed_field] = _generate_person(rng)[changed_field]
            if rng.random() < 0.9:
                tables["human"].append(
                    (
                        fill_id,
                        qid,
                        person["gender"],
                        person["born"],
                        person["died"],
                        person["count"],
                    )
                )
            for column in ("sitelink", "country", "occupation"):
                copies = 2 if rng.random() < 0.05 else 1
                tables[f"human_{column}"] += [
                    (fill_id, qid, value) for value in person[column]
                ] * copies
        chain = [(n, n + 1) for n in range(5000, 5011)]
        cycles = [
            (5011, 5009),
            (5020, 5020),
            (5021, 5022),
            (5022, 5021),
            (5022, 5022),
            (5022, 5023),
            (5023, 5010),
        ]
        random_edges = [tuple(rng.sample(OCCUPATIONS[12:], 2)) for _ in range(6)]
        tables["occupation_parent"] += [
            (fill_id, *edge) for edge in chain + cycles + random_edges + chain[:1]
        ]
    tables["human_country"].append((1, 1001, 77))
    return tables


def _generate_labels(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        "  ",
        "\t",
        "NA",
        'a "b", c\\',
        "line\nfeed",
        "Ünï \U0001f600",
        "name",
        "Name",
        "x" * 5000,
    ]
    entities = [*COUNTRIES * 3, 701, 701, 702, 703, *OCCUPATIONS[:20], *PEOPLE[:60]] * 3
    return [
        (
            10 * n - 50,
            rng.choice([None, 1, 5, 11]),
            qid,
            rng.choice(["en", "en", "fr", "EN"]),
            rng.choice(texts),
        )
        for n, qid in enumerate(entities)
    ]


def _generate_claims(rng: random.Random) -> list[tuple]:
    invalid_values = [
        None,
        "",
        "Q",
        "q702",
        " Q701",
        "Q701 ",
        "Q" + "9" * 19,
        "unknown",
        "1950-01-01",
        "+1234567890-01-01",
    ]
    values_by_property = {
        31: ["Q500"] * 8 + ["Q0500", "Q5"],
        21: ["Q701", "Q702", "Q0703"],
        27: [f"Q{country}" for country in COUNTRIES],
        106: [f"Q{occupation}" for occupation in OCCUPATIONS],
        569: ["+1952-00-00T00:00:00Z", "-0310-04-22T00:00:00Z", "+0000-"],
        570: ["+2001-01-01T00:00:00Z", "+000001999-01-01"],
    }
    claims = [
        (
            qid,
            property_id,
            rng.choice(invalid_values if rng.random() < 0.2 else choices),
        )
        for qid in PEOPLE[1:60]
        for property_id, choices in values_by_property.items()
        for _ in range(rng.choice([0, 1, 1, 3]))
    ]
    claims += [(country, 31, "Q3624078") for country in [*COUNTRIES, 30, 44]]
    claims += [
        (9, 31, "Q3024240"),
        (100, 31, "Q28171280"),
        (701, 31, "Q48264"),
        (704, 31, "Q48264"),
        (705, 31, "Q48264 "),
    ]
    claims += [
        (qid, 297, code)
        for qid, code in [
            (1950, "NA"),
            (30, "AA"),
            (30, "AB"),
            (30, "AB"),
            (9, "OL"),
            (44, None),
        ]
    ]
    claims += [
        (6000, 279, "Q12737077"),
        (12737077, 279, "Q6005"),
        (6100, 279, "Q6100"),
        (6050, 279, "Q012737077"),
    ]
    claims += [(n + 1, 279, f"Q{n}") for n in range(6000, 6010)]
    classes = ["Q12737077", "Q6000", "Q6050", "Q6004", "Q6010", "Q6100"]
    return claims + [
        (occupation, 31, value)
        for occupation in OCCUPATIONS
        for value in rng.sample(classes, 2)
    ]


def _generate_dump_listing() -> list[tuple[str, bool]]:
    valid_names = [
        "a/kb-20240422-all.json.gz",
        "kb-20240429-all.json.gz",
        "m.b/-20240429-redo-all.json.gz",
        "kb-20240506-all.json.gz",
    ]
    invalid_names = [
        "kb-20240431-all.json.gz",
        "kb-20240423-ALL.json.gz",
        "k.b-20240423-all.json.gz",
        "a-kb-20240423-all.json.gz",
    ]
    invalid_names += [
        "kb-20240423-all.json.gz.tmp",
        "kb-2024042-all.json.gz",
        "kb-20240423-small.json.gz",
        "kb-20240423/x-all.json.gz",
    ]
    listing = [(f"dumps/{name}", True) for name in valid_names + invalid_names]
    return listing + [
        ("dumps/kb-20240424-all.json.gz", False),
        ("old/kb-20240425-all.json.gz", True),
        ("parsed/20240415/label.csv", False),
    ]


def _generate_files(rng: random.Random) -> dict[str, list[str]]:
    def format_field(value) -> str:
        return r"\N" if value is None else str(value)

    files = {}
    for folder in ("20240422", "20240429", "20240429/trial", "20240506"):
        people = [
            (qid, _generate_person(rng))
            for qid in rng.sample(PEOPLE, 120) + [1001] * 20
        ]
        contents = {
            "human": [
                ",".join(map(format_field, (qid, p["gender"], p["born"], p["count"])))
                for qid, p in people
            ]
            + REPAIRED_PEOPLE,
            "occupation_parent": [f"{n},0{n + 1}" for n in OCCUPATIONS * 2],
            "label": [
                f"{qid},{text}"
                for start in (1045, 1060)
                for qid, text in enumerate(LABEL_FIELDS, start)
            ],
        }
        for column in ("sitelink", "country", "occupation"):
            contents[f"human_{column}"] = [
                f"{qid},{value}" for qid, p in people for value in p[column]
            ] + ["3000,30,x"]
        for name, lines in contents.items():
            files[f"parsed/{folder}/{name}.csv"] = rng.sample(
                lines + BAD_LINES, len(lines + BAD_LINES)
            )
    uri_prefix = "http://kb.example/entity/"
    return files | {
        "parsed/20240429/occupation_parent.csv": [],
        "parsed/20240429/human.csv.bak": ["9,701,1950,1"],
        "parsed/20240415/human.csv": ["9,701,1950,1"],
        "parsed/20241399/human.csv": ["9,702,1950,1"],
        "parsed/20240601/trial/Human.csv": ["9,702,1950,1"],
        "parsed/tmp/human.csv": ["9,701,1950,1"],
        "catalog/project.tsv": [
            "url\tlabel\tcode\tnote\ttype",
            'u\t"Velan\tvelanwiki\t\twikipedia\textra',
            "v\tLater\tvelanwiki",
            "\t\tNA",
            "u\tNo code",
            "",
        ],
        "catalog/gender_labels.tsv": [
            "id\tlabel\tlang\ttype",
            "701\tone\ten\tbias",
            "701\ttwo\ten\tbias",
            "702\t\ten\tbias",
        ]
        + ["703\tno type\ten", "NA\tshadowed\ten\tproject"],
        "catalog/country_iso.tsv": [
            "lang\tid\tlabel",
            "iso_3166_1\t1950\tNA",
            "iso_3166_1\t01950\tNB",
            "\t30\tAA",
        ],
        "catalog/country_export_en.tsv": ["country\tcountryLabel\tiso_3166_1"]
        + [
            f'{uri_prefix}Q1950\t"Quoted" \\\tNA',
            f"{uri_prefix}Q030\t padded \t",
            f"{uri_prefix}Q9\t\tOL",
            f"{uri_prefix}Q9\t\tOL",
        ]
        + [
            f"{uri_prefix}Q{'9' * 20}\tToo big\tXX",
            f"{uri_prefix}Q5x\tJunk",
            f"{uri_prefix}Q7\tcar\rriage\t#",
            f'{uri_prefix}Q8\t""\t\\N',
        ],
        "catalog/country_export_fr.tsv": [
            "countryLabel\tcountry",
            f"Côte, d'\t{uri_prefix}Q1950",
            f"label\t{uri_prefix}Q2",
            "seul",
        ],
        "import/people.tsv": [
            "sitelinks\tid\tbirthyear\tgender",
            "1\t7\t\t701",
            "2\t007\t1950\t702",
            "\t-8\t-5",
            "1\tx\t1\t1",
        ]
        + ["3000000000\t9\t 1950\t701\textra"],
    }


def _changes(rng: random.Random) -> list[tuple]:
    midnight = datetime(2024, 4, 22, tzinfo=UTC)
    rows = []
    for revision_id in rng.sample(range(10_000), 240):
        person = _generate_person(rng)
        edited_at = midnight + timedelta(
            seconds=rng.choice([-1, 0, 1, 3599, 3600, 3600, 90_000])
        )
        delay = timedelta(
            microseconds=rng.choice([5, 3_600_000_000, 3_600_000_001, 200_000_000_000])
        )
        array_values = [
            rng.choice([None, person[c], person[c] * 2 + [None]])
            for c in ("country", "occupation", "sitelink")
        ]
        qid = 1001 if rng.random() < 0.33 else rng.choice([*PEOPLE[:70], 4001, 4002])
        row = (
            revision_id,
            qid,
            edited_at,
            edited_at + delay,
            rng.random() < 0.15,
            person["gender"],
            person["born"],
            None,
            *array_values,
        )
        rows += [row] * rng.choice([1, 1, 3])
    return rows
