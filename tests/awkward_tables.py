"""Synthetic input tables dominated by edge cases. All names, pages and corrupt files are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

NBSP = chr(0xA0)
BOM = chr(0xFEFF)
ACUTE = chr(0x301)
CLEF = chr(0x1D11E)

COURSES = [
    *["MAT 1001"] * 6,
    "MAT1001",
    "MAT 1001 ",
    "MAT 2002L",
    "MAT 2002",
    "MAT 3003",
    "PHYSX 3003",
    "PHYS 1",
    "ART 1&2",
    "ART <1>#x",
    "ART 5%41+",
    "ART\t7",
    "BIO",
    "BIO 1",
    "BIO  2",
    "mat 1001",
    " MAT 1001",
    "AB 12",
    "",
    None,
]
SURVEY_ONLY_COURSES = ["ZOO 9", "ZOO 1", "CAT 5", "MAT 0001", "MAT 0000"]
NAMES = [
    "Ada One",
    "Ada One ",
    "ADA ONE",
    "Ada  One",
    "Ada Onee",
    "Ada Oneee",
    "Bo Two",
    "Bo Two Jr",
    "Two, Bo",
    "Cy O'Three",
    "Dé Four",
    f"De{ACUTE} Four",
    "Ed ~*Five/",
    'Flo "<Six>" & Co',
    f"Gus {CLEF}",
    "Gus Ｗ",
    "Weiß",
    "nan",
    "",
    "X",
    None,
    "Wolfeschlegelsteinhausen Bergerdorff the Elder",
    "Wolfeschlegelsteinhausen Bergerdorf the Eldar",
]
SURVEY_NAMES = [
    "One, Ada",
    f" One ,Ada{NBSP}",
    "One, Adda",
    "Two, Bo, Jr",
    "Tow, Bo",
    "Two,",
    ",",
    "Four, De",
    "Seven, Hal",
    "\t",
    *NAMES,
]
MEASURES = [
    *[f"{letter} Grades" for letter in "AABBCDF"],
    "Withdrawn",
    "a grades",
    "B Grades ",
    None,
]
VALUES = [
    *map(str, [0, 0, 1, 1, 2, 2, 3, 4, 8, 12, 40]),
    "12.0",
    " 12\t",
    ".5",
    "2.",
    "+3",
    "-1",
    "1.2e1",
    "1e999",
    "1,234",
    "1d",
    "0x1p3",
    "inf",
    "NaN",
    "",
    f"{NBSP}3",
    "٣",
    "1 2",
    None,
    None,
]
SHARES = [
    *["0%"] * 5,
    "25%",
    "25%",
    "50%",
    "100%",
    "33.3%",
    "62.5",
    "6%2%%",
    " 12.5 % ",
    "1e1%",
    "-5%",
    "62,5%",
    "nan%",
    "",
    None,
]
TITLES = [
    "Algebra",
    "Algebra",
    "Algebra II",
    " Algebra",
    "Straße & <Art>",
    'Say "ah"\n',
    "aaaaaaaaaaaaaaaaaaab",
    "",
    None,
]
TERMS = [
    "mat",
    " MAT ",
    "ma",
    "m",
    "",
    None,
    "mat 1001 - algebra",
    "algebra (mat",
    "ada",
    "a  o",
    "%",
    "%4",
    "_a",
    ".*",
    "*f",
    "ss",
    "ß",
    "straße &",
    CLEF,
    "é",
    "dé f",
    "aaaaaaaaa",
    "aaaaaaaaaaaaaaaab",
    "zz",
    f"{NBSP}bo\t",
    "bergerdorff the elder",
    "bergerdorff the elder!",
    "o ",
    "01",
]
QUERY_STRINGS = [
    "",
    "?",
    "#?dept=MAT",
    "?dept=MAT",
    "?dept=MAT#x&prof=X",
    "?dept=mat",
    "?dept",
    "?dept=",
    "?DEPT=MAT",
    "?xdept=MAT",
    "?depts=MAT",
    "?dept=ZOO&dept=MAT",
    "?d%65pt=BIO",
    "?pr%6F%66=Ada+One",
    "??dept=MAT",
    "?a=dept=MAT",
    "?course=MAT1001",
    "?course=MAT+1001",
    "?course=MAT2002L",
    "?course=mat2002l",
    "?course=BIO",
    "?course=+MAT1001%C2%A0",
    "?course=1MAT",
    "?course=123",
    "?dept=MAT&course=nope",
    "?course=MAT1001&prof=",
    "?prof&prof=X",
    "?prof=ada%20one",
    "?prof=Bo+Two",
    "?prof=D%C3%A9+Four",
    "?prof=Dé Four",
    "?prof=%",
    "?prof=%4",
    "?prof=%zz%41%-1",
    "?prof=%E9%C3",
    "?prof=%ED%A0%80",
    "?prof=%F0%9D%84",
    "?prof=a=b",
    "?prof=weiss",
    "?prof=a\nb",
    "?&&prof=X&",
]
CSV_CELLS = [
    "2025-26",
    "MAT 1001",
    "A Grades",
    "7",
    "",
    "N/A",
    '"null"',
    " NA",
    '"a,b"',
    '"a\tb"',
    '"say ""hi"""',
    '"two\r\nlines"',
    'mid"quote',
    '"closed"tail"',
    '""',
    "é",
    " ",
]
DASHBOARD_PAGES = [
    "",
    "no markup, at all",
    "<html><head><title>Sheet, one</title><style>p{}</style></head><body><script>x='<b title=1>'</script>",
    "<span>Early, Name</span><label>(All)<span>Inside, Label</span></label><p><SPAN>&nbsp;Two, Bo </SPAN><span>Plain",
    "<div role=checkbox><input><span>One,</span> Ada<script>,x</script></div>"
    "<div class='a tab-tv-node'>Four, D&eacute;</div>",
    "<p> <!-- a, b -->late text</p><p>a < b\nc</p></i>"
    "<img title=''><br aria-label><b role=\"button\"></b><i title=a title=b>",
    "<div title='long'>\n "
    + "word\n" * 30
    + f"</div><u>{CLEF * 70}</u><u>{'x' * 58}   </u><u>{'x' * 58}   y</u>",
    "<div><b>(All)</div><span>One, Ada</span><![odd]><span>Cut, Short<b title='x",
]
FILTER_TITLES = [
    "(All)",
    "Null",
    "null",
    " Null ",
    "",
    "Ada One",
    f"{NBSP}Ada One ",
    "A &amp;amp; B",
    "O&#39;Three",
    "x\ny",
    "x\ry",
]
# Names and courses that occur only once, so that some groups contain only nulls.
ORPHAN_GRADES = [
    (9001, "2024-25", None, "A Grades", "1", "Graded Nowhere"),
    (9002, "2024-25", "MAT 7", "A Grades", None, "Without Value"),
    (9003, None, "MAT 8", None, "x", "Without Measure"),
    (9004, "2024-25", "NOB 1", "A Grades", "1", None),
]
ORPHAN_SURVEYS = [
    (9001, None, None, "Nowhere, Surveyed", *[None] * 5),
    (9002, "NUL 1", None, None, *[None] * 5),
]
START_TIME = datetime(2026, 8, 3, 23, 58, tzinfo=timezone.utc)
GRADE_HEADER = ["Academic Year", "Course Listing", "Measure Names", "Measure Values"]
SURVEY_HEADER = [
    "Subject + Catalog",
    "Course Name",
    "Instructor Name",
    "Excellent",
    "Very Good",
    "Good",
    "Fair",
    "Poor",
]


def generate_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    names = [name for name in NAMES if name is not None]

    def generate_rows(count: int, row_factory) -> list[tuple]:
        return [
            (row_id, *row_factory())
            for row_id in rng.sample(range(-20, 5 * count), count)
        ]

    def make_grade() -> tuple:
        return (
            pick(["2022-23", "2023-24", "2024-25", "", None]),
            pick(COURSES),
            pick(MEASURES),
            pick(VALUES),
            pick(NAMES),
        )

    def make_survey() -> tuple:
        return (
            pick(COURSES + SURVEY_ONLY_COURSES),
            pick(TITLES),
            pick(SURVEY_NAMES),
            *rng.choices(SHARES, k=5),
        )

    def make_timestamp() -> datetime:
        return START_TIME + timedelta(
            seconds=20 * rng.randrange(15), microseconds=pick([0, 0, 1])
        )

    def make_download_csv() -> str:
        return _random_csv_text(
            rng,
            GRADE_HEADER,
            lambda: (pick(["2024-25", "2025-26"]), *make_grade()[1:4]),
            ",",
        )

    def make_response_body() -> str | None:
        edge_cases = [
            None,
            "",
            f"{BOM} \r\n{NBSP}",
            "<HTML>",
            " " * 15 + "<html>",
            " " * 16 + "<html>",
            BOM + make_download_csv(),
        ]
        return pick(edge_cases) if rng.random() < 0.2 else make_download_csv()

    def make_export_file() -> tuple:
        dataset = pick(["grades", "grades", "surveys", "surveys", "other"])
        header, row_factory = (
            (SURVEY_HEADER, make_survey)
            if dataset == "surveys"
            else ([*GRADE_HEADER, "Professor"], make_grade)
        )
        return (
            dataset,
            "export.csv",
            _encode_randomly(
                rng, _random_csv_text(rng, header, row_factory, pick(",,,\t\t;"))
            ),
        )

    def make_landing_file() -> tuple:
        file_name = pick(
            [
                "a.csv",
                "a.csv",
                "a.csv",
                "_a: [1].csv",
                ".csv",
                "a.CSV",
                "a.csv.crdownload",
                "acsv",
            ]
        )
        payload = (
            _encode_randomly(rng, make_download_csv())
            if rng.random() < 0.3
            else make_download_csv().encode()
        )
        return (
            pick([*names, "é" * 90, "_a@b=c:%41.."]),
            file_name,
            make_timestamp(),
            payload,
        )

    def make_filter_page() -> tuple:
        return (
            pick(["", "\n"]).join(
                f'<a class="FIText" title="{pick(FILTER_TITLES + names)}">'
                for _ in range(12)
            ),
        )

    surveys = generate_rows(400, make_survey)
    searches = generate_rows(
        120, lambda: (pick([1, 2, 3, None]), make_timestamp(), pick(TERMS))
    )
    requests = generate_rows(
        200,
        lambda: (
            pick([1, 2, 4, None]),
            make_timestamp(),
            "https://ratings.example/" + pick(QUERY_STRINGS),
        ),
    )
    return {
        "grade_rows": generate_rows(1500, make_grade) + ORPHAN_GRADES,
        "survey_rows": surveys
        + [(5000 + offset, *pick(surveys)[1:]) for offset in range(30)]
        + ORPHAN_SURVEYS,
        "export_files": generate_rows(120, make_export_file),
        "filter_pages": generate_rows(6, make_filter_page),
        "dashboard_pages": [
            (7 * index % 11, html) for index, html in enumerate(DASHBOARD_PAGES)
        ],
        "roster_lines": generate_rows(
            40,
            lambda: (pick(["", "\t"]) + pick([*names, "New Name"]) + pick(["", NBSP]),),
        ),
        "fetch_responses": generate_rows(
            90,
            lambda: (
                rng.randrange(6),
                rng.randrange(8),
                pick(names),
                make_timestamp(),
                pick([*[200] * 8, 500, None]),
                make_response_body(),
            ),
        ),
        "landing_files": generate_rows(60, make_landing_file),
        "search_log": searches + rng.choices(searches, k=20),
        "link_requests": requests + rng.choices(requests, k=30),
    }


def _random_csv_text(
    rng: random.Random, header: list[str], row_factory, separator: str
) -> str:
    columns = list(range(len(header)))
    if rng.random() < 0.4:
        rng.shuffle(columns)
        columns = rng.choice([columns, columns[1:], [*columns, columns[0]]])
    records = [
        [
            rng.choice(["{}", "{}", " {}" + NBSP, '"{}"']).format(header[column])
            for column in columns
        ]
    ]
    for _ in range(rng.randrange(12)):
        values = row_factory()
        cells = [
            (
                _quote_csv_field(values[column] or "")
                if rng.random() < 0.85
                else rng.choice(CSV_CELLS)
            )
            for column in columns
        ]
        records.append(
            rng.choices(
                [cells, cells[:2], cells[:1], [], [*cells, ""]], [30, 2, 1, 2, 1]
            )[0]
        )
    lines = "".join(
        separator.join(cells) + rng.choice(["\n", "\r\n", "\r"]) for cells in records
    )
    return (
        rng.choice(["", "", "\r\n"])
        + rng.choices([lines, lines.rstrip("\r\n"), lines + '"cut""'], [8, 3, 1])[0]
    )


def _quote_csv_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if set(value) & set(',\t"\n') else value


def _encode_randomly(rng: random.Random, text: str) -> bytes:
    utf16_le = (BOM + text).encode("utf-16-le")
    utf16_be = (BOM + text).encode("utf-16-be")
    valid = [
        text.encode(),
        (BOM + text).encode(),
        text.encode("latin1", "replace"),
        utf16_le,
        utf16_be,
    ]
    corrupt = [
        b"",
        utf16_le[:-1],
        utf16_le + b"\x00\xd8",
        (BOM + text).encode() + b"\xff",
        text.encode() + b"\xed\xa0\x80",
    ]
    return rng.choice(valid if rng.random() < 0.85 else corrupt)
