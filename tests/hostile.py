"""Generate a small snapshot of edge cases. All rows and malformed text are synthetic test data.

Covers hot keys, ties, nulls, NaN, extreme values, unusual names and many kinds of malformed CSV.
"""

import random
from datetime import date, timedelta

from arbolake.schema import DISEASES, FIELD_TYPES, FIELDS
from tests.support import HEADER, NOW, make_csv_line, write_snapshot

MAX_INT = 2**31 - 1
MUNICIPALITY_CODES = [str(3100100 + offset) for offset in range(14)] + [
    "3300100",
    "123",
]
LAST_SUNDAY = date(2026, 6, 7)
LONG_SERIES = [
    (MUNICIPALITY_CODES[0], 1, 235),
    (MUNICIPALITY_CODES[0], 2, 120),
    (MUNICIPALITY_CODES[1], 0, 70),
    (MUNICIPALITY_CODES[13], 0, 60),
]
EDGE_CASE_DISEASES = ["Zika", "", "febre amarela/2 %2F+é", "007", "~"]
CHECKPOINT_WEEKS = [
    *[(2026, week) for week in (23, 23, 23, 22, 22, 10, 0, -3, 40, MAX_INT, None)],
    *[(2025, week) for week in (10, 22, 23, 52, 53, None)],
    *[(2019, 10), (2022, 5), (2027, 1), (None, None), (None, 23), (-MAX_INT, 1)],
]
EDGE_CASE_VALUES = {
    "int": [None, None, -1, 0, 5, MAX_INT],
    "bigint": [None, None, 123, -310010012345, 2**63 - 1],
    "float": [
        None,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        -999.0,
        101.5,
    ],
    "date": [None, None, date(2026, 6, 1), date(2026, 6, 14), date(1969, 12, 28)],
}
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "NA",
        "5.0",
        "+5",
        "-0",
        "007",
        " 5",
        "5 ",
        "1e3",
        "1E-2",
        ".5",
        "5.",
        ".",
        "-",
    ],
    *["1f", "NaN", "Infinity", "1e39", "0x10", "２", '"5"'],
    *["2147483648", "-2147483648", "9" * 19, "\t"],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-1-7",
        "07/01/2024",
        "5\r",
    ],
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    "<html>em manutenção</html>",
    "," * 29,
    HEADER,
    '"',
    "#note",
]
EDGE_CASE_HEADERS = [
    HEADER.upper(),
    HEADER + ",extra",
    HEADER.replace("casos,p_rt1", "p_rt1,casos"),
    HEADER.replace("nivel,", "NÍVEL,"),
    HEADER.rsplit(",", 1)[0],
    " " + HEADER,
]


def write_adversarial_snapshot(output_dir, seed=1):
    generator = _AdversarialDataGenerator(seed)
    checkpoints = generator.checkpoints()
    bronze = generator.bronze()
    return write_snapshot(
        output_dir,
        municipality_sheet=generator.sheet(),
        checkpoints=checkpoints,
        checkpoint_history=generator.history(),
        api_responses=generator.responses(checkpoints, bronze),
        raw_lines=generator.raw(bronze),
        bronze_rows=bronze,
        staged_rows=generator.staged(bronze),
        service_years=generator.service_years(),
        service_weeks=generator.service_weeks(bronze),
    )


class _AdversarialDataGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def numbers(self, count):
        """Return distinct, non-contiguous ids in random order. Some may be negative."""
        return self.sample(range(-count, 50 * count), count)

    def disease(self):
        return self.choice(EDGE_CASE_DISEASES if self.chance(0.1) else DISEASES)

    def pair(self):
        return (
            (MUNICIPALITY_CODES[0], "dengue")
            if self.chance(1 / 3)
            else (self.choice(MUNICIPALITY_CODES), self.disease())
        )

    def moment(self):
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        age = timedelta(
            days=self.choice([0, 3, 10, 10, 20]), minutes=self.choice([0, 0, 25])
        )
        return NOW - age + jitter

    def fields(self, code, week_start, district=0):
        year, week, _ = week_start.isocalendar()
        row = {
            name: self.randint(0, 30)
            + (self.choice([0, 0.5, 0.1]) if dtype == "float" else 0)
            for name, dtype in FIELD_TYPES.items()
        }
        row |= {
            "data_ini_se": week_start,
            "se": year * 100 + week,
            "id": int(f"{code}{year}{week:02d}{district:05d}"),
            "localidade_id": district,
            "versao_modelo": week_start
            + timedelta(days=self.choice([-2, 2, 9, 16, 37, 44])),
            "nivel": self.choice([1, 1, 2, 3, 3, 4]),
            "casos": int(self.paretovariate(0.9)) - 1,
            "pop": self.choice([1000.0, 2000.0]),
            "umidmed": 70.1 if code == MUNICIPALITY_CODES[1] else row["umidmed"],
        }
        for name in self.sample(FIELDS, self.choice([0, 0, 1, 4])):
            row[name] = self.choice(EDGE_CASE_VALUES[FIELD_TYPES[name]])
        return row

    def recent_fields(self, code):
        return self.fields(
            code, LAST_SUNDAY - timedelta(weeks=self.choice([0, 1, 2, 3, 23]))
        )

    def line(self, code, bronze):
        if self.chance(0.08):
            return self.choice(EDGE_CASE_LINES)
        if self.chance(0.06):
            return "".join(
                self.line(code, bronze) for _ in range(self.choice([2, 2, 3, 6]))
            )
        row = (
            dict(self.choice(bronze)) if self.chance(0.2) else self.recent_fields(code)
        )
        if self.chance(0.3):
            row[self.choice([*FIELDS, *["id", "versao_modelo", "se"] * 3])] = (
                self.choice(EDGE_CASE_TEXTS)
            )
        text = make_csv_line(**row)
        return text[: self.randrange(len(text))] if self.chance(0.04) else text

    def body(self, code, bronze):
        if self.chance(0.12):
            return self.choice([None, "", " \r\n\n", HEADER, HEADER + "\r"])
        header = self.choice(EDGE_CASE_HEADERS) if self.chance(0.2) else HEADER
        lines = [header, *[self.line(code, bronze) for _ in range(self.randint(0, 4))]]
        newline = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", newline])
            + newline.join(lines)
            + self.choice(["", newline])
        )

    def sheet(self):
        cells = [("31", code) for code in MUNICIPALITY_CODES[:11]] + [
            *[
                ("33", "3300100"),
                ("31", "3300100"),
                (" 31 ", f" {MUNICIPALITY_CODES[11]}  "),
            ],
            ("031", "0000123"),
            *[
                ("--", MUNICIPALITY_CODES[12]),
                (None, MUNICIPALITY_CODES[3]),
                ("31", MUNICIPALITY_CODES[0]),
                ("31", None),
                ("31", "n/d"),
            ],
            *[
                ("31", "3100999\n"),
                ("31", "\t3100998"),
                ("31", "1234567890"),
                ("31", "+3100997"),
            ],
            *[("0", "3100996"), ("31", "3100995.0"), ("31", "")],
        ]
        row_numbers = [1, 4, 7, *range(8, 200, 3)]
        return [
            (
                row_no,
                uf,
                self.choice(["Serra", None]),
                "1",
                "Vale",
                "1",
                code,
                f" São {row_no}",
            )
            for row_no, (uf, code) in zip(row_numbers, [("31", "3100777")] * 3 + cells)
        ]

    def checkpoints(self):
        keys = [
            (c, d)
            for c in MUNICIPALITY_CODES[1:]
            for d in (*DISEASES, "Zika")
            if self.chance(0.8)
        ]
        rows = [
            (*key, *CHECKPOINT_WEEKS[n % len(CHECKPOINT_WEEKS)], self.moment())
            for n, key in enumerate(keys)
        ]
        return [(MUNICIPALITY_CODES[0], "dengue", 2026, 23, None), *rows]

    def history(self):
        return [
            (n, *self.pair(), *self.choice(CHECKPOINT_WEEKS), self.moment())
            for n in self.numbers(400)
        ]

    def responses(self, checkpoints, bronze):
        requests = [
            (disease, code, year, 1, 23 if year == 2026 else 53)
            for code in MUNICIPALITY_CODES
            for disease in DISEASES
            for year in (2022, 2024, 2025, 2026, 2026)
            if self.chance(0.6)
        ]
        for code, disease, year, week, _ in checkpoints:
            if year in (2025, 2026) and week is not None and week < 23:
                requests += [
                    (disease, code, year, week + 1, 23 if year == 2026 else 53)
                ] * 2
        for _ in range(300):
            code, disease = self.pair()
            start_week = self.choice([-MAX_INT, 0, 54, *range(1, 54)])
            end_week = self.choice(
                [start_week - 1, start_week, start_week + 1, start_week + 3]
            )
            requests.append(
                (
                    disease,
                    code,
                    self.choice([2023, 2026, MAX_INT]),
                    start_week,
                    end_week,
                )
            )
        requests += [("zika", MUNICIPALITY_CODES[0], 2026, 1, 23)] * 100
        statuses = [200] * 7 + [404, 429, 500, 503, 204, None]
        rows = [
            (
                n,
                *request,
                self.choice(statuses),
                self.body(request[1], bronze),
                self.moment(),
            )
            for n, request in zip(self.numbers(len(requests)), requests)
        ]
        return rows + self.sample(rows, 40) + [rows[-1]] * 100

    def raw(self, bronze):
        file_keys = [
            (*self.pair(), self.choice([2019, 2025, 2026, 2026, 2026]))
            for _ in range(1500)
        ]
        rows = [
            (n, disease, code, year, self.line(code, bronze))
            for n, (code, disease, year) in zip(self.numbers(len(file_keys)), file_keys)
        ]
        blank_file_rows = [
            (10**9 + n, "zika", code, 2022, " ")
            for n, code in enumerate(MUNICIPALITY_CODES)
        ]
        return rows + blank_file_rows

    def bronze(self):
        rows = [
            self.fields(code, LAST_SUNDAY - timedelta(weeks=weeks_ago), district)
            | {"disease": disease}
            for code, district, n_weeks in LONG_SERIES
            for disease in DISEASES[:2]
            for weeks_ago in range(n_weeks)
            if self.chance(0.95)
        ]
        for _ in range(600):
            rows.append(
                self.recent_fields(self.choice(MUNICIPALITY_CODES))
                | {"disease": self.disease()}
            )
        hot_key_row = self.fields(MUNICIPALITY_CODES[0], date(2026, 5, 31)) | {
            "disease": "dengue"
        }
        rows += (
            [hot_key_row] * 500
            + [hot_key_row | {"id": None}] * 200
            + self.sample(rows, 50)
        )
        return [row | {"row_id": n} for n, row in zip(self.numbers(len(rows)), rows)]

    def staged(self, bronze):
        rows = []
        for stage_id in self.numbers(1200):
            code, disease = self.pair()
            new_row = self.recent_fields(code) | {"disease": disease}
            batch_metadata = {
                "batch_no": self.choice([-1, 2, 10]),
                "received_at": self.moment(),
            }
            row = self.choice(bronze) if self.chance(0.2) else new_row
            rows.append(row | batch_metadata | {"stage_id": stage_id})
        return rows

    def service_years(self):
        file_keys = [
            (c, d, year)
            for c in MUNICIPALITY_CODES
            for d in DISEASES
            for year in range(2022, 2027)
        ]
        statuses = [200] * 6 + [500, None]
        return [(*key, self.choice(statuses)) for key in file_keys if self.chance(0.9)]

    def service_weeks(self, bronze):
        rows = []
        for entry_id in self.numbers(3000):
            code, disease = self.pair()
            year_week = self.choice([2023, 2025, 2026]), self.randint(0, 54)
            rows.append((entry_id, disease, code, *year_week, self.line(code, bronze)))
        return rows
